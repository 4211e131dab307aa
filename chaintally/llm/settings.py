"""Production settings shared by the reports and the corpus pipeline."""

from chaintally.llm.mixing import Curriculum
from chaintally.llm.sharding import ShardTree
from chaintally.llm.urls import ALLOW, BLOCK

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

TOXICITY_THRESHOLD = 0.7

# Weights average 5, 2 and 1 over training. High-weight sources decay as low-weight ones ramp up.
CURRICULUM = Curriculum(
    schedules=((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.25, 0.75, 2.25)),
    budget=1.5,
    max_epochs=2,
)

# Two regions, three racks per region, four shards per rack.
SHARDS = ShardTree.uniform(24)
