"""Byte-pair encoding against the tokenizers library and against plain merging."""

import os
import random

import pytest

from shelfmark.llm import word_bpe

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizers")
ODD = [None, "", " ", "a<|startoftext|>B <|endoftext|><|endoftext|>x <|endof", "é é́ İ Σας \x1c\x85 x\xa0y \x0b\x0c z", "漢字 かな 🙂🙂",
       "'S 'll it'sn't 123 ½①", "́a ́", "x" * 3000, "ab" * 30000, "ſ K Å ﬁ", "a\x00b", "!!!??--==", "\xa0\xa0  ", "word " * 9000]


@needs_model
def test_ids_and_texts_equal_the_library(spark):
    from tokenizers import Tokenizer

    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("abetinorsh  \n.,éüжд漢①0123456789'<>|́ ABC\xa0") for _ in range(pick.randrange(80))) for _ in range(800)]
    table = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    encoded = word_bpe.with_token_ids(table, MODEL)
    library = Tokenizer.from_file(MODEL)
    for row in encoded.select("*", word_bpe.decode_tokens("token_ids", MODEL).alias("again")).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.decoded == row.again == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.with_token_ids(table.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("suffix", ["", "$"])
def test_cut_fragments_merge_as_whole_words(suffix):
    """A small vocabulary made up for the test; long and short fragments must agree too."""
    letters = "abcdef"
    merges = [("a", "b"), ("b", "c"), ("ab", "ab"), ("d", "e" + suffix), ("c", "d"), ("e", "e")]
    tokens = [*letters, *(c + suffix for c in letters), *(a + b for a, b in merges)]
    merger = word_bpe.FragmentMerger({t: k for k, t in enumerate(dict.fromkeys(tokens))}, merges, suffix)
    names = {k: t for k, t in enumerate(dict.fromkeys(tokens))}
    pick = random.Random(4)
    words = ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 60))) for _ in range(300)]
    ids, bounds = merger.encode(words)
    found = memoryview(ids).cast("i").tolist()
    for word, first, last in zip(words, bounds, bounds[1:]):
        plain = [*word[:-1], word[-1] + suffix]
        while True:
            ranks = [merges.index(p) if p in merges else 99 for p in zip(plain, plain[1:])]
            if min(ranks, default=99) == 99:
                break
            at = ranks.index(min(ranks))
            plain[at:at + 2] = [plain[at] + plain[at + 1]]
        assert [names[k] for k in found[first:last]] == plain
    assert len(merger.fragments(merger.symbols(["afafaf"]))) == 6  # no token holds "af" or "fa"
