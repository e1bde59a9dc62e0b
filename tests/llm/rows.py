"""Small document tables that tests build themselves."""

import random

import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A ``documents`` table with the given texts, numbered from 0 (or ``{doc_id: text}``)."""
    items = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    sources = sources or [f"src{i % 3}" for i in range(len(items))]
    rows = [(i, text, "en", source, len(text or "")) for (i, text), source in zip(items, sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(seed, n, vocabulary=400):
    """``n`` made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(np.base_repr(rng.randrange(vocabulary) + 1296, 36).lower()) for _ in range(n)]
