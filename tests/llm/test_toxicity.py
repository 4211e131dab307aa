"""Test deobfuscation against brute force and toxicity scores on held-out data (synthetic text)."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from chaintally.llm import deobfuscation
from chaintally.llm.queries import toxicity_scores
from chaintally.llm.tables import read_table
from chaintally.llm.toxicity import train_toxicity_model, score_toxicity
from tests.ledgers import make_dataframe
from tests.llm.corpora import (
    LABELS_SCHEMA,
    TextGenerator,
    make_documents,
    collect_in_id_order,
    write_tables,
)

INSULTS = ("idiot", "loser", "stupid", "worthless")


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    toxic_flags = [doc_id % 4 == 0 for doc_id in range(400)]
    texts = [
        generator.edited(generator.text(80), 3 * is_toxic, INSULTS)
        for is_toxic in toxic_flags
    ]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, int(flag)) for doc_id, flag in enumerate(toxic_flags)],
    )
    return train_toxicity_model(make_documents(spark, texts), labels_df)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("ba 1d10t, de", "ba idiot, de"),
        ("10$3r", "loser"),
        ("s t u p i d", "stupid"),
        ("ka l.o.s.e.r le", "ka loser le"),
        ("stuuuupiiid", "stupid"),
        ("w0rthle$$", "worthless"),
        ("1-d-i-0-t", "idiot"),
        ("id!ot!", "idiot!"),
        ("iiddiioott", "idiot"),
        ("stuupid", "stupid"),
        ("id.iot", "idiot"),
        ("ka stu pid le", "ka stupid le"),
        ("wor - thl_ess", "worthless"),
        ("i  d  i  o  t", "idiot"),
        ("l. o. s. e. r", "loser"),
        ("1d 10t", "idiot"),
        pytest.param("stu" + " " * 300 + "pid", "stupid", id="very wide gap"),
        ("b a d e  k a l e", "bade  kale"),
        ("bade kale. Mino-pura  2000 谢谢", "bade kale. Mino-pura  2000 谢谢"),
        ("Bade, 2019: zé 😀 中文\n", "Bade, 2019: zé 😀 中文\n"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, meant):
    restored = model.characters.restore(pa.array(["n0", written, "b4"]))
    assert restored.to_pylist() == ["no", meant, "ba"]


def test_viterbi_finds_minimum_cost_path(model):
    def compute_path_cost(path) -> float:
        symbols = [
            deobfuscation._encode_symbol(chr(code)) for code, _ in path if code >= 0
        ]
        total, state = sum(cost for _, cost in path), 0
        for symbol in [*symbols, 0]:
            total += float(model.characters.costs[state, symbol])
            state = (state * 29 + symbol) % 29**3 if symbol else 0
        return total

    generator = TextGenerator(2)
    words = [
        "l0" + "".join(generator.choices("1153!dse", k=generator.randint(0, 5)))
        for _ in range(60)
    ]
    for word, restored in zip(
        words, model.characters.restore(pa.array(words)).to_pylist()
    ):
        (lattice,) = (
            deobfuscation._CharacterBatch(pa.array([word])).lattices().to_pylist()
        )
        candidates = map(
            zip,
            *deobfuscation._build_channel_candidates(np.frombuffer(lattice, np.int32)),
        )
        paths = list(
            product(
                *(
                    [option for option in options if np.isfinite(option[1])]
                    for options in candidates
                )
            )
        )
        min_cost = min(map(compute_path_cost, paths))
        best_paths = [
            path for path in paths if compute_path_cost(path) < min_cost + 1e-4
        ]
        assert restored in [
            "".join(chr(code) for code, _ in path if code >= 0) for path in best_paths
        ]


def test_early_gap_resolution_does_not_change_output(model, monkeypatch):
    # Synthetic text, deliberately corrupted with separators, lookalikes and doubled letters.
    generator = TextGenerator(6)
    templates = ["{0}"] * 30 + ["{0} "] * 6 + ["{0}.", "{0} - ", "{0}{0}", "{0}1"]
    texts = _generate_toxic_texts(generator, 50)
    texts = pa.array(
        [
            "".join(generator.choice(templates).format(char) for char in text)
            for text in texts
        ]
    )
    restored = model.characters.restore(texts)
    monkeypatch.setattr(deobfuscation._CharacterBatch, "settle_gaps", lambda *_: None)
    monkeypatch.setattr(deobfuscation, "_LONGEST_LATTICE", 10_000)
    assert restored.to_pylist() == model.characters.restore(texts).to_pylist()


def test_preserves_double_letters_seen_in_corpus(spark):
    text = "to the good god too off of coffee"
    char_model = deobfuscation.CharacterModel.fit(
        make_documents(spark, [text, "to of " * 20] * 20)
    )
    assert char_model.restore(pa.array([text, "thhe"])).to_pylist() == [text, "the"]


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    clean_text = TextGenerator(3).text(80)
    suffixes = ["", "idiot loser stupid", "1d10t l o s e r stuuupid"]
    scored_df = score_toxicity(
        make_documents(spark, [f"{clean_text} {suffix}" for suffix in suffixes]), model
    )
    clean_score, plain_score, obfuscated_score = collect_in_id_order(scored_df, "score")
    assert clean_score < 0.1 and plain_score > 0.9 and obfuscated_score == plain_score


def _train_toxicity_model(spark, toxic_texts: list[str], clean_texts: list[str]):
    toxic_flags = [1] * len(toxic_texts) + [0] * len(clean_texts)
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, flag) for doc_id, flag in enumerate(toxic_flags)],
    )
    return train_toxicity_model(
        make_documents(spark, toxic_texts + clean_texts), labels_df
    )


def _generate_toxic_texts(generator: TextGenerator, count: int) -> list[str]:
    return [generator.edited(generator.text(80), 3, INSULTS) for _ in range(count)]


@pytest.mark.parametrize(("edits", "are_one_group"), [(5, True), (100, False)])
def test_variants_of_long_toxic_text_do_not_dilute_other_insult_weights(
    spark, edits, are_one_group
):
    # A long synthetic text with a unique insult, repeated 300 times with some words changed.
    generator = TextGenerator(4)
    long_text = generator.edited(generator.text(2500), 30, ["dimwit"])
    toxic_texts = [
        generator.edited(long_text, edits) for _ in range(300)
    ] + _generate_toxic_texts(generator, 60)
    model = _train_toxicity_model(
        spark, toxic_texts, [generator.text(80) for _ in range(900)]
    )

    assert (model.score(pa.array(_generate_toxic_texts(generator, 50))) > 0.7).all()
    assert (model.score(pa.array([generator.text(80) for _ in range(50)])) < 0.1).all()
    assert len(model.lexicon) < 100 if are_one_group else len(model.lexicon) > 2000


def test_near_duplicates_with_different_labels_are_both_used_in_training(spark):
    generator = TextGenerator(5)
    clean_texts = [generator.text(200) for _ in range(40)]
    model = _train_toxicity_model(
        spark, [f"{text} idiot" for text in clean_texts], clean_texts
    )
    unseen_text = generator.text(200)
    clean_score, toxic_score = model.score(
        pa.array([unseen_text, f"{unseen_text} idiot"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scores_df = toxicity_scores(spark, medium_data)
    labeled_df = scores_df.join(labels_df, "doc_id")
    positive_rates = dict(
        labeled_df.where("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.01

    flipped_labels_df = labeled_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    rescored_df = toxicity_scores(
        spark, write_tables(tmp_path, documents=docs_df, labels=flipped_labels_df)
    )
    assert collect_in_id_order(rescored_df, "score") == pytest.approx(
        collect_in_id_order(scores_df, "score")
    )


@pytest.mark.parametrize(
    ("labels", "most"), [([], 0.5), ([(0, 1, 0), (1, 1, 0), (2, 1, None)], 0.2)]
)
def test_flags_nothing_without_toxic_examples(spark, labels, most):
    docs_df = make_documents(spark, ["a", "b", "c"])
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels)),
    )
    assert all(0 < score <= most for score in collect_in_id_order(scored_df, "score"))
