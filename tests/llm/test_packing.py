import os
import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from changeflow.llm.packing import pack_documents, plan_sequences

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")


def packed(counts, capacity):
    """Lengths by sequence, after checking that offsets have no gaps and every piece is placed once."""
    bins, seen = defaultdict(list), defaultdict(set)
    for length, first, last, sequence, offset in plan_sequences(counts, capacity):
        for n in range(first, last):
            assert n not in seen[length]
            seen[length].add(n)
            bins[sequence + n - first].append((offset, length))
    assert {n: len(s) for n, s in seen.items()} == {n: c for n, c in counts.items() if c}
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return [[length for _, length in sorted(pieces)] for pieces in bins.values()]


def fewest(lengths, capacity):
    """The least number of sequences, by trying all packings."""
    best = [len(lengths)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for j in {room: j for j, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, rooms[:j] + [rooms[j] - lengths[i]] + rooms[j + 1:])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best[0]


def test_plans_are_whole_and_near_the_least():
    rng = random.Random(1)
    worse = 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = {n: lengths.count(n) for n in lengths}
        extra = len(packed(counts, 20)) - fewest(lengths, 20)
        assert 0 <= extra <= 1
        worse += extra
    assert worse <= 5


def test_large_counts_fill_sequences():
    counts = {n: 1000 + n for n in range(1, 2049)}
    least = max(sum(n * c for n, c in counts.items()) / 2048, sum(c for n, c in counts.items() if n > 1024))
    rows = plan_sequences(counts, 2048)
    used = max(sequence + last - first for _, first, last, sequence, _ in rows)
    assert len(rows) < 20_000 and used <= 1.01 * least


@needs_tokenizer
def test_documents_come_back_whole(spark):
    rows = [(1, "word " * 5000, 9), (2, None, 9), (3, "", 9), (4, "a short text", 9), (4, "a short text", 9), (None, "no id", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = [r.asDict() for r in pack_documents(docs, TOKENIZER, 2048).collect()]
    whole = Tokenizer.from_file(TOKENIZER)
    long = sorted((r for r in got if r["doc_id"] == 1), key=lambda r: r["piece"])
    ids = b"".join(bytes(r["ids"]) for r in long)
    assert zlib.crc32(ids) == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in whole.encode("word " * 5000, add_special_tokens=False).ids + [0]))
    assert [r["start"] for r in long] == [0, 2048, 4096] and len(got) == 8
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
