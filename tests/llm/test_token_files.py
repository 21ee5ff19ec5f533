import heapq
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from changeflow.llm.token_files import Decoder, canonical_codes, code_lengths, encode_bits, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def huffman_bits(counts):
    """The least number of bits without a limit, by joining the two rarest again and again."""
    heap, bits = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        bits += both
        heapq.heappush(heap, both)
    return bits


def test_codes_are_shortest_within_their_limit():
    rng = random.Random(3)
    for _ in range(30):
        counts = np.array([rng.choice([0, 1, rng.randint(1, 10), rng.randint(1, 10_000)]) for _ in range(rng.randint(2, 300))])
        lengths = code_lengths(counts, 30)
        used = lengths > 0
        assert (used == (counts > 0)).all()
        if used.sum() > 1:
            assert (counts * lengths).sum() == huffman_bits(counts.tolist()) and (0.5 ** lengths[used]).sum() == 1
            short = code_lengths(counts, 9)
            assert short.max() <= 9 and (0.5 ** short[used]).sum() == 1 and (counts * short).sum() >= (counts * lengths).sum()


def test_ids_come_back():
    rng = np.random.default_rng(4)
    for size in (0, 1, 2, 511, 512, 513, 40_000):
        ids = np.minimum(rng.geometric(0.01, size), 3000).astype(np.uint32)
        lengths = code_lengths(np.bincount(ids, minlength=3001) if size else np.zeros(3001, int))
        codes, _ = canonical_codes(lengths)
        bits, checkpoints = encode_bits(ids, lengths, codes)
        assert (Decoder(lengths).decode(bits, checkpoints, size) == ids).all() if size else len(checkpoints) == 0
        assert len(bits) <= lengths[ids].sum() / 8 + 12


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_documents_come_back_in_order(spark, tmp_folder):
    rows = [(7, "some words " * 60_000, 1), (3, "Earlier text.\n\nTwo lines", 1), (None, "no id", 1), (5, None, 1), (6, "", 1), (9, "same", 1), (9, "same", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    write_token_files(docs, TOKENIZER, f"{tmp_folder}/some", end_id=2)
    got = sorted(read_token_files(spark, f"{tmp_folder}/some").collect(), key=lambda r: r["start"])
    whole, start = Tokenizer.from_file(TOKENIZER), 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: r[0] or 0), strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)
    write_token_files(docs.limit(0), TOKENIZER, f"{tmp_folder}/none", end_id=2)
    assert read_token_files(spark, f"{tmp_folder}/none").count() == 0
