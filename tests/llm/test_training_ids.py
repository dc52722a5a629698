"""Packed pieces keep their tokens, and the toxicity risk fits its sample."""

import os

import numpy as np
from tokenizers import Tokenizer

from reviewlens.llm import packing, toxicity


def test_packed_pieces_decode_to_their_texts(spark):
    """Missing and repeated ids, repeated rows, empty texts and one longer than a sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = ["one two three", "", None, "long " * 70, "one two three", "same id, other text"]
    docs = spark.createDataFrame(list(zip([1, None, None, 4, 1, 1], texts, strict=True)), "doc_id long, text string")
    rows = packing.packed_with_ids(packing.token_pieces(docs, path, 32, with_ids=True), 32).collect()
    tokenizer, want = Tokenizer.from_file(path), []
    for doc, text in zip([1, None, None, 4, 1, 1], texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(doc or 0, start, ids[start : start + 32]) for start in range(0, len(ids), 32)]
    assert sorted((r.doc_id or 0, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted(want)
    free = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == free.get(r.sequence_id, 0)
        free[r.sequence_id] = r.offset + r.length
    assert max(free.values()) <= 32


def test_risk_counts_the_confirmed_cases_of_the_sample():
    """A word that half of the toxic and a tenth of the other texts hold.

    With a third of all text toxic, most texts with it are toxic, whether or not
    all of them are confirmed.
    """
    toxic, other = np.repeat([[1.0], [0.0]], 500, axis=0), np.repeat([[1.0], [0.0]], [200, 1800], axis=0)
    w, b = toxicity.positive_unlabelled(toxic, np.concatenate([toxic, other]), 1 / 3)
    assert w[0] + b > 0 > b
