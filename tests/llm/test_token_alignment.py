"""Token alignment against a plain byte-by-byte comparison of whole texts."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np

from salesmith.llm import token_alignment


def test_alignment_matches_whole_texts_compared_byte_by_byte(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    aligner = token_alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    texts = [
        None, "", " ", "  ", "a", " a", "a ", "a  b\n\n c \t d", "Hello, world! It's 2024.", "naïve café — 漢字 🙂 x", "odd ▁ mark",
        "<|endoftext|> <s> </s> <unk>", "tab\tand space  ", "x" * 5000, "The licence of the licensed work, unalignable words " * 40, "a", "nul \x00 x\r\n y",
    ]
    want, linked = [], []
    for text in texts:
        data = f" {text}".encode() if text else b""
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        said = [[known[i] for i in side] for known, side in zip((aligner.a_bytes, aligner.b_bytes), ids)]
        if any(b"".join(x) != data for x in said):
            ids, said = [[], []], [[], []]
        at = [np.repeat(np.arange(len(x)), [len(t) for t in x]).tolist() for x in said]
        links = sorted(set(zip(*at)))
        both = sorted(set(np.cumsum([len(t) for t in said[0]]).tolist()) & set(np.cumsum([len(t) for t in said[1]]).tolist()))
        groups = []
        for x, y in zip([0, *both], both):
            groups.append("|".join(",".join(str(side[i]) for i in sorted(set(where[x:y]))) for side, where in zip(ids, at)))
        want.append([len(ids[0]), len(ids[1]), len(groups), len(links), sha256(";".join(groups).encode()).hexdigest() if groups else ""])
        linked.append([(ids[0][i], ids[1][j]) for i, j in links])
    count = Counter(pair for links in linked for pair in links)
    most = {y: max(n for (_, z), n in count.items() if z == y) for _, y in count}
    monkeypatch.setattr(token_alignment, "BUNDLE_BYTES", 2000)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    found = {r.doc_id: r for r in token_alignment.align_tokens(docs, *files).collect()}
    assert len(found) == len(texts)
    for i, (expected, links) in enumerate(zip(want, linked)):
        r = found[i]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256] == expected, texts[i]
        assert (r.n_best, r.count_sum) == (sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links))
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_pieces_of_any_size_give_the_same_overlaps():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(1, 40)), 60)) for _ in range(2))
        whole = [x.tolist() for x in token_alignment.overlaps(a, b)]
        assert all([x.tolist() for x in token_alignment.overlaps(a, b, steps)] == whole for steps in (1, 2, 3, 7))
        assert len(whole[0]) == len(np.union1d(a, b))
