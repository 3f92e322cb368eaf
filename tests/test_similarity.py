"""Similarity jobs: approximate neighbours against exact ones, Jaccard top-k against brute force."""

import datetime as dt
import itertools
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from newsflow.operators import neighbours
from newsflow.plans import jobs


def test_comparing_two_full_blocks_takes_little_memory():
    """Made-up vectors; a table of all similarities of two blocks alone would take 34 MB."""
    rows = list(np.random.default_rng(2).standard_normal((neighbours.BLOCK, 8)).astype(np.float32))
    ids = np.arange(neighbours.BLOCK)
    items = pd.DataFrame({"item_id": ids, "vector": rows})
    queries = pd.DataFrame({"query_id": ids, "vector": rows, "nearness": 0, "seen": [[i] for i in ids]})
    tracemalloc.start()
    found = neighbours._compare(items, queries, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3 * neighbours.BLOCK and (found["query_id"] != found["item_id"]).all()
    assert peak < 25e6
