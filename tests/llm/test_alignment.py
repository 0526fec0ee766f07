"""Token alignment against a walk over each text's tokens."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from verdant.llm.alignment import align_tokens
from verdant.llm.queries import OTHER_TOKENIZER, TOKENIZER
from verdant.llm.tokens import TokenizerFile, byte_of_symbols

FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

# Texts made up for the test, some with the strings of special tokens.
ODD = [None, "", " ", "  ", "a", "a ", "a  b ", " a", "\n\n x", "<|endoftext|> hi", "<s> </s> <unk>", "▁ x", "x▁y", "héllo wörld", "日本語 テキスト", "\t tab\r\n", "😀 😀x",
       "\x00 z", "<0x0A> q", "x" * 50 + " " * 50 + "y", "\u0301 ﬁ Ⅷ \u3000wide"]


@pytest.fixture(scope="module")
def files():
    return TokenizerFile.read(TOKENIZER), TokenizerFile.read(OTHER_TOKENIZER)


def plainly(texts, files):
    """The expected figures of each text, by cutting both token lists at their common ends."""
    plain, pieces = Tokenizer.from_str(files[0].content.decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1].content)
    plain.encode_special_tokens = True
    byte_of, found, times = byte_of_symbols(), [], Counter()
    spell = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        ids = (plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelt = [bytes(byte_of[c] for c in plain.id_to_token(i)) for i in ids[0]], [spell(i) for i in ids[1]]
        if not text or any(b"".join(own) != f" {text}".encode() for own in spelt):
            found.append(None)
            continue
        ends = [list(accumulate(map(len, own))) for own in spelt]
        groups, before = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(own, at, strict=True) if before < e <= end] for own, at in zip(ids, ends, strict=True)])
            before = end
        times.update((a[-1], b[-1]) for a, b in groups)
        found.append((*map(len, ids), groups))
    most = {}
    for (_, b), n in times.items():
        most[b] = max(n, most.get(b, 0))
    for own in found:
        if own is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups = own
        counts = [(times[a[-1], b[-1]], most[b[-1]]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield n_a, n_b, len(groups), len(groups), sum(n == top for n, top in counts), sum(n for n, _ in counts), hashlib.sha256(written.encode()).hexdigest()


def test_alignment_of_odd_and_real_texts(spark, data_dir, files):
    own = random.Random(1)
    texts = ODD + ["".join(own.choice(" ab \ncé日<|>'s12 .") for _ in range(own.randrange(60))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(50).collect()]
    found = {r.doc_id: tuple(r[f] for f in FIGURES) for r in align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *files).collect()}
    assert [found[i] for i in range(len(texts))] == list(plainly(texts, files))


def test_no_texts_align(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).isEmpty()
