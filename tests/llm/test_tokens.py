import os

import pytest
from tokenizers import Tokenizer

from changeflow.llm.tokens import TextEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = ["", " a\tb ", "Don't STOP!! it's 12,5% Ünïté é  x\u001cy <|endoftext|> 日本語", "x" * 5000,
         "The end. the, End ... a., <|ENDOFTEXT|> b<|startoftext|>. ÉTÉ, été. I.", "ΟΔΟΣ ὈΔΥΣΣΕΎΣ ok", " \n ", "é é ÿ ß ẞ", "a\0b \0 c",
         "a \u00a0 b\u3000 c \n\n d\n\n\ne  \n", "q\r\n\r\nw  e\x85 r", "“hi”  there\u2003 \u2003x", "a\n\nb  c \nd\n e", "end\n\n", "end. \n", "\nstart",
         "word.'s it's. one,'s x's! a'b (c) d'' e.'re f$$$ g,%%% h-i j_k l\\ m[n] ÉÈ!! `o` {p}"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cut_texts_give_the_ids_of_whole_ones(name):
    path = os.path.join(FOLDER, name)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    encoder, whole = TextEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    want = [b"".join(i.to_bytes(4, "little") for i in whole.encode(t, add_special_tokens=False).ids) for t in TEXTS]
    for _ in range(2):  # new, then remembered stretches
        assert list(encoder.encode([t.encode() for t in TEXTS])) == want
