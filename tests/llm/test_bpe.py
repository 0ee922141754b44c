import numpy as np
import pytest
import tiktoken
from sondeqc.llm import bpe

#: Texts made up to hold odd white space, signs beyond ASCII, long words and repeated ones.
TEXTS = [None, "", " ", "  a  b \n c", "a\0 b", "\0", "x" * 900, " " * 50 + "z", "ab" * 3000, "don't   stop\t now  x\x1c y", "ΑΒΓ 漢字漢字 😀😀", "a \n b", " lead", "trail ", "same", "same", "unbelievably, thoroughly  odd <|endoftext|>"]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_ranks(bpe.default_ranks()))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=codec.ids, special_tokens={})


def test_ids_match_the_tokenizer_library_and_decode_to_the_text(corpus, library):
    docs = corpus(list(enumerate(TEXTS))).selectExpr("*", "'x' as ids")
    rows = {r.doc_id: r for r in bpe.round_trip(docs, bpe.default_ranks()).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_long_words_are_contracted_like_short_ones(codec):
    words = [w.encode() for w in ("mississippi", "aaaaaaaaaaaaaaaaaaaaa", "antidisestablishmentarianism", "\t\t\t \n\n", "qzxj")]
    ids = codec._words(words)
    for w in words:
        if w not in codec.ids:
            assert np.frombuffer(ids[w], "<u4").tolist() == codec._long(w)


def test_remembered_pieces_are_dropped_without_effect(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 5)
    for text in ["one two three four", "two three five six seven", "eight nine"]:
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_empty_table(corpus):
    assert bpe.round_trip(corpus([]), bpe.default_ranks()).count() == 0
