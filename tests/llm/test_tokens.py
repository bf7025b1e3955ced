import os
import random

import pytest
from tokenizers import Tokenizer

from tickscope.llm import bpe, packing

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
ODD = ["", " ", None, "\n\n a  b\t\tc \n", "<|endoftext|>x <|startoftext|> <|ENDOFTEXT|>", "don't I'LL 'S", "ΌΣΟΣ Σ İstanbul", "café　x\x85y\x1cd", "aaaaaaaaaaa haha", "日本語 한국어 x²½", "  lead", "a   b  "]


def texts():
    random.seed(5)
    pool = "abcdefgh  \n\t'strem.,!<|>0123é ü　Σ日"
    return [*ODD, *ODD, *("".join(random.choices(pool, k=random.randint(0, 60))) for _ in range(400)), "word " * 30_000]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_equal_the_librarys(docs, path):
    library = Tokenizer.from_file(path)
    for r in bpe.encode(docs(texts()), path).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids, r.text


def test_decoded_text_equals_the_librarys(docs):
    library = Tokenizer.from_file(WORD)
    for r in bpe.decode(bpe.encode(docs(ODD), WORD), WORD).collect():
        assert r.decoded == library.decode(r.token_ids, skip_special_tokens=False)


def test_packing_is_whole_and_tight(docs):
    rows = packing.pack(docs(texts()), BYTE, 64).collect()
    library = Tokenizer.from_file(BYTE)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts()]
    found = [0] * len(sizes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == found[r.doc_id] and r.length <= 64
        found[r.doc_id] += r.length
    assert found == sizes
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.02 * sum(sizes) / 64 + 1


def test_empty_tables(docs):
    assert bpe.encode(docs([]), WORD).count() == packing.pack(docs([]), BYTE).count() == 0
