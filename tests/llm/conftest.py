"""Tables of small made-up documents."""

from __future__ import annotations

import os
import sys

import pytest
from samples import DOCUMENTS, ODD_TEXTS, made_texts

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Python workers import the package too, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, lang, source, ...) with columns whose names clash with the operators' own."""
    texts = [*ODD_TEXTS, *made_texts(60)]
    return [(i, t, "en" if i % 3 else None, f"host{i % 4}" if i % 7 else None, "clash", "clash", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
