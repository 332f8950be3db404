import random
from itertools import pairwise

from sitecorpus.llm.components import connected_components
from tests.llm.support import components


def test_handles_chains_stars_and_duplicate_edges(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1500), 500)
    edges = [
        *pairwise(range(500)),
        *pairwise(shuffled_nodes),
        *((9000, node) for node in range(2000, 2500)),
        (1, 0),
        (0, 1),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (-1, -1)], "a long, b long")
    )
    assert dict(components_df.collect()) == components(
        {node for edge in edges for node in edge}, edges
    )
