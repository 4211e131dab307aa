"""Generate a small random ledger with skewed keys and the dirty data that jobs must handle.

All data is synthetic, including the invalid amounts and malformed JSON.
"""

import json
from datetime import timedelta
from random import Random

from chaintally.functions.addresses import ZERO_ADDRESS
from tests.ledgers import make_contract, utc

FUNGIBLE_TOKENS = ["f0", "f1", "f2", "f3", "f4", "both", "late"]
NFTS = ["n0", "n1", "both"]
TOKENS = [*FUNGIBLE_TOKENS, "n0", "n1", "unflagged", "absent"]
# The last two sort differently by code point than by UTF-16 code unit.
ADDRESSES = [
    *(f"a{n}" for n in range(36)),
    "A1",
    "",
    " a1",
    "f1",
    "n1",
    "ａ",
    "\U0001d44e",
]

NATIVE_AMOUNTS = [0, 1, 7, 10**18, 3 * 10**18, 10**26 - 1, 10**26, 10**33 + 1, -5, None]
AMOUNTS = [
    *(
        "0",
        "1",
        "5",
        "-0",
        "+7",
        "-12",
        "007",
        "9" * 26,
        "1" + "0" * 26,
        "9" * 52,
        "1" + "0" * 52,
    ),
    *(str(2**256 - 1), "-" + "9" * 78, "0" * 77 + "3"),
]
INVALID_AMOUNTS = [
    None,
    "",
    " 5",
    "5\n",
    "1.5",
    "0x1f",
    "1e3",
    "--1",
    "+",
    "1" * 79,
    "٣",
]
ID_LISTS = [
    "1",
    "2",
    "07",
    "10",
    "1 2 3",
    "2 2",
    " 3  10 ",
    "a\tb",
    "ａ \U0001d44e",
    " ",
    "",
    None,
]
DECIMALS = ["18", "0", "4", "100", "007", "", "-1", " 2", "1.5", "1000", "2\n", None]
NAMES = [
    "Plain",
    "",
    " padded ",
    'a,"b"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "t\tab",
    "한",
    None,
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "12",
    "words",
    '{"address": "a1"',
    "[1]",
    "[{}",
    "{} {}",
    "[{}]x",
]

TIMESTAMPS = [
    *(
        "2019-02-10 23:59:59.999999",
        "2019-02-11",
        "2019-02-28 23:30",
        "2019-03-01",
        "2019-03-17",
    ),
    *("2019-03-25 06:00", "2019-03-31 23:59:59", "2019-04-01", "2019-04-07 18:00"),
    *(
        "2019-04-13 23:59:59.999999",
        "2019-04-14",
        "2019-04-15",
        "2019-04-16",
        "2019-04-20",
    ),
]
TIME_GAPS = [timedelta(minutes=n) for n in (0, 0, 0, 30, 61, 360)]
DELAYS = [timedelta(hours=n) for n in (0, 0, 0, 24, 29.5, 30, 120)]


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float, value, default):
        return value if self.random.random() < probability else default

    def amount(self) -> str | None:
        return self.pick(self.sometimes(0.15, INVALID_AMOUNTS, AMOUNTS))

    def side(self, hot_address: str, probability: float) -> str | None:
        return self.sometimes(
            probability, hot_address, self.sometimes(0.08, None, self.pick(ADDRESSES))
        )

    def movement(self, hot_address: str) -> dict:
        block_timestamp = utc(self.pick(TIMESTAMPS)) + self.pick(TIME_GAPS)
        return {
            "from_address": self.side(hot_address, 1 / 3),
            "to_address": self.side(hot_address, 0.1),
            "block_timestamp": block_timestamp,
            "block_number": self.random.randrange(100),
            "loaded_at": block_timestamp + self.pick(DELAYS),
        }

    def transaction(self) -> dict:
        row = self.movement("exchange") | {
            "transaction_hash": f"h{self.random.randrange(600)}",
            "transaction_index": self.random.randrange(3),
            "value": self.pick(NATIVE_AMOUNTS),
            "gas_price": self.pick([None, 1, 20, 30, 2**55]),
            "receipt_gas_used": self.pick([None, 21000, 2**55]),
            "receipt_status": self.pick([1, 1, 0, None]),
        }
        return row | self.sometimes(
            0.15, {"to_address": f"once{self.random.random()}"}, {}
        )

    def transfer(self, parent_tx: dict) -> dict:
        token = self.sometimes(
            1 / 3, "f0", self.sometimes(1 / 3, "n0", self.pick(TOKENS))
        )
        token_ids = self.sometimes(0.5, "7", self.pick(ID_LISTS))
        row = self.movement(ZERO_ADDRESS) | {
            "transaction_hash": self.sometimes(
                0.05, "orphan", parent_tx["transaction_hash"]
            ),
            "log_index": self.random.randrange(60),
            "token_address": token,
            "value": token_ids if token in NFTS else self.amount(),
        }
        purchase_fields = {
            "to_address": parent_tx["from_address"],
            "loaded_at": parent_tx["loaded_at"],
        }
        return row | self.sometimes(0.4, purchase_fields, {})

    def delivered(self, rows: list[dict], *key_columns: str) -> list[dict]:
        """Add redeliveries and duplicates. Rows are identical if key and `loaded_at` both match."""
        redelivered = [
            row | {"loaded_at": row["loaded_at"] + timedelta(days=9)}
            for row in rows[:25]
        ]
        rows_by_key = {
            tuple(row[name] for name in (*key_columns, "loaded_at")): row
            for row in rows + redelivered
        }
        distinct_rows = list(rows_by_key.values())
        return distinct_rows + self.random.sample(distinct_rows, 20)

    def block(self, index: int) -> tuple:
        """Return a block with a random height. Parents may be missing or form chains and cycles."""
        parent_hash = self.pick(
            [
                None,
                "unknown",
                *(f"b{index + offset}" for offset in (-3, -1, -1, -1, 0, 1)),
            ]
        )
        hashes = [
            self.sometimes(0.05, None, f"h{self.random.randrange(600)}")
            for _ in range(8)
        ]
        transaction_hashes = self.pick([None, [], hashes, hashes + hashes[:2]])
        return (
            f"b{index}",
            parent_hash,
            self.random.randrange(4),
            utc(self.pick(TIMESTAMPS)),
            transaction_hashes,
        )

    def json_object(self, **fields) -> dict:
        included_fields = {
            name: value for name, value in fields.items() if value or self.pick([0, 1])
        }
        return included_fields | self.sometimes(
            0.2, {"extra": {"address": "x", "value": "1"}}, {}
        )

    def record(self, feed: str) -> str | None:
        value = self.sometimes(
            0.1, 10**17, self.pick(ID_LISTS) if feed == "nft" else self.amount()
        )
        if feed == "native":
            fields = self.json_object(
                address=self.side("exchange", 1 / 3), balance=value
            )
        else:
            fields = self.json_object(
                value=value,
                token_address=self.sometimes(0.1, None, self.pick(TOKENS)),
                from_address=self.side(ZERO_ADDRESS, 1 / 3),
                to_address=self.side(ZERO_ADDRESS, 0.1),
            )
        return self.sometimes(0.12, self.pick(MALFORMED_JSON), json.dumps(fields))

    def payload(self) -> str | None:
        entries = [
            self.json_object(
                code=self.pick(NAMES),
                name=self.pick(NAMES),
                balance_or_id=self.amount(),
                decimal=self.pick([*DECIMALS, 6]),
            )
            for _ in range(self.random.randrange(4))
        ]
        text = json.dumps(entries, ensure_ascii=self.pick([True, False]))
        return self.sometimes(0.2, self.pick(MALFORMED_JSON), text)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _EdgeCaseRowGenerator(seed)
    pick = generator.pick
    transactions = [generator.transaction() for _ in range(400)]
    transfers = [
        generator.transfer(
            generator.sometimes(0.2, transactions[0], pick(transactions))
        )
        for _ in range(700)
    ]
    asset_classes = ["native", "fungible", "nft"] * 70 + ["other"] * 5
    search_terms = [
        *ADDRESSES,
        *["exchange"] * 20,
        " \tEXCHANGE\r\n",
        " a2",
        "unknown",
        None,
    ]
    return {
        "native_transactions": generator.delivered(transactions, "transaction_hash"),
        "token_transfers": generator.delivered(
            transfers, "transaction_hash", "log_index"
        ),
        "contracts": [
            *(
                make_contract(token, fungible=True, selectors=["pay"])
                for token in FUNGIBLE_TOKENS[:-1] * 2
            ),
            *(
                make_contract(token, nft=True, selectors=["own", None, "own"])
                for token in NFTS
            ),
            make_contract("f1", fungible=False, nft=False),
            make_contract("late", fungible=False),
            make_contract("late", fungible=True, loaded="2019-04-15 04:30:00.000001"),
            make_contract("unflagged", selectors=None),
            make_contract("a5", fungible=False),
        ],
        "token_metadata": [
            (token, pick(NAMES), pick(NAMES), pick(DECIMALS))
            for token in [*TOKENS[:-3], ""]
        ],
        "opening_native": [(pick(ADDRESSES), generator.amount()) for _ in range(60)],
        "opening_fungible": [
            (pick(ADDRESSES), pick(TOKENS), generator.amount()) for _ in range(150)
        ],
        "opening_nft": [
            (pick(ADDRESSES), pick(TOKENS), pick(ID_LISTS), pick(ID_LISTS))
            for _ in range(150)
        ],
        "staged_records": [
            (n, feed, generator.record(feed)) for n, feed in enumerate(asset_classes)
        ],
        "portfolio_documents": [
            (n, pick(ADDRESSES), asset_class, generator.payload())
            for n, asset_class in enumerate(asset_classes)
        ],
        "address_lookups": [
            (n, utc(pick(TIMESTAMPS)), pick(search_terms)) for n in range(120)
        ],
        "blocks": [generator.block(index) for index in range(60)],
    }
