"""Links of two tokenizers against a plain version that uses both libraries, and odd rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import sf_dir
from tickwise.llm import alignment

# Made-up texts: special tokens by name, odd white space, bytes without a piece, repeated words.
TEXTS = [
    None, "", " ", "a", "the cat sat", "the cat sat", "<|endoftext|> <s> x", "tab\tand\n\nlines  end ", "naïve 漢字 \U00013000 ok", "not given back ▁ here", "ﬁne", "the the the " * 3000,
]


def _files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _plain(texts: list[str | None]) -> tuple[list[tuple], Counter, dict]:
    """Every text's measures, the links of each pair and the documents of each pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(_files()[0]), SentencePieceProcessor(model_file=_files()[1])
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in a byte-level vocabulary
    decoded = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    links, within, cuts = Counter(), defaultdict(set), []
    for i, text in enumerate(texts):
        a = [(t, bytes(decoded[c] for c in first.id_to_token(t))) for t in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(t, bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t) else second.id_to_piece(t).replace("▁", " ").encode()) for t in second.encode(text or "")]
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
            cuts.append(None)
            continue
        ends = [np.cumsum([len(x) for _, x in some]).tolist() for some in (a, b)]
        common, groups, own, x, y = set(ends[0]) & set(ends[1]), [], [], 0, 0
        for end in sorted(common):
            i_a, i_b = ends[0].index(end, x) + 1, ends[1].index(end, y) + 1
            groups.append(f"{','.join(str(t) for t, _ in a[x:i_a])}|{','.join(str(t) for t, _ in b[y:i_b])}")
            own += [(a[j][0], b[k][0]) for j in range(x, i_a) for k in range(y, i_b) if ends[0][j] > ends[1][k] - len(b[k][1]) and ends[1][k] > ends[0][j] - len(a[j][1])]
            x, y = i_a, i_b
        links.update(own)
        for pair in own:
            within[pair].add(i)
        cuts.append((len(a), len(b), groups, own))
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    rows = [
        (len_a, len_b, len(groups), len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own), hashlib.sha256(";".join(groups).encode()).hexdigest())
        for len_a, len_b, groups, own in (c or (0, 0, [], []) for c in cuts)
    ]
    return [r if r[0] else (*r[:6], "") for r in rows], links, within


@pytest.mark.parametrize("limits", [None, (8, 500)])
def test_alignment_equals_plain_version(spark, monkeypatch, limits):
    if limits:  # many small blocks
        monkeypatch.setattr(alignment, "BLOCK_DOCS", limits[0])
        monkeypatch.setattr(alignment, "BLOCK_LINKS", limits[1])
        monkeypatch.setattr(alignment, "_SLOT", np.uint64(3))
    given = [r.text for r in spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("text").collect()]
    texts = TEXTS + given[:150]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found, pairs = alignment.align(docs, *_files())
    rows, links, within = _plain(texts)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == rows
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == {p: (len(within[p]), n) for p, n in links.items()}


def test_bitmaps_round_trip():
    draw = np.random.default_rng(2)
    for documents in (1, 7, 100, 3000):
        has = draw.random((40, documents)) < draw.random((40, 1)) ** 3
        key, slot = np.nonzero(has)
        maps = alignment.Bitmaps.pack(key * 5, slot, documents)
        place, back = maps.unpack(documents)
        assert sorted(zip((maps.keys[place] // 5).tolist(), back.tolist())) == list(zip(key.tolist(), slot.tolist()))
        assert maps.sizes.tolist() == [n for n in has.sum(1).tolist() if n]


def test_odd_tables(spark):
    docs = spark.createDataFrame([("x", "a b", 1), ("x", "a b", 1), (None, None, 2)], "name string, block string, pair int")
    found, pairs = alignment.align(docs, *_files(), id_column="name", text_column="block")
    assert sorted((r.name or "", r.n_links) for r in found.collect()) == [("", 0), ("x", 2), ("x", 2)]
    empty, none = alignment.align(docs.limit(0), *_files(), id_column="name", text_column="block")
    assert empty.collect() == [] and none.collect() == []
