"""Each operator against a brute-force version, a round trip or held-out texts, on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmith.llm import chat, contamination, language, main_text, near_duplicates, neighbours, packing
from salesmith.llm import personal_data, repeated_text, secret_scan

DOCS = "doc_id long, text string"


def sentence(seed: int, words: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = sentence(1, 200)
    near = base.replace(" ", "  ", 3) + " more words"
    return [
        (1, base), (2, base), (3, near), (4, sentence(2, 80) + " " + " ".join(base.split()[40:70])),
        (5, None), (6, ""), (7, " \n"), (8, "one"), (9, "one"), (10, "ab " * 3000), (11, sentence(3, 300)), (11, sentence(3, 300)),
    ]


def test_packing_places_every_piece_once_and_without_gaps(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_pieces(packing.tokenized_pieces(spark.createDataFrame(texts, DOCS), file, 64), 64, 20).collect()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file)
    want = [(d, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for d, t in texts]
    held: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        held[r.doc_id] = held.get(r.doc_id, b"") + bytes(r.ids)
    assert all(held[d] == ids for d, ids in want if d != 11)
    end: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64 and len(end) <= -(-sum(end.values()) // 64) + 2


def test_packed_corpus_holds_the_token_ids_of_every_document(spark, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = dict(texts)
    held = dict.fromkeys(docs, b"")
    for r in sorted(corpus_pipeline.pack_sequences(spark, spark.createDataFrame(list(docs.items()), DOCS), "").collect()):
        held[r.doc_id] += bytes(r.ids)
    for doc, text in docs.items():
        assert np.frombuffer(held[doc], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def edited(text: str, seed: int, edits: int) -> str:
    """The text with some words replaced."""
    said, rng = text.split(), np.random.default_rng(seed)
    for at in rng.integers(0, len(said), edits):
        said[at] = f"new{rng.integers(1_000_000)}"
    return " ".join(said)


def test_near_duplicates_match_all_pairs(spark, texts):
    """Edited copies of one text are alike in part only, so their buckets hold several groups."""
    texts = texts + [(100 - i, edited(sentence(7, 200), i, 4 + i % 14)) for i in range(60)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, DOCS), words=2).collect()
    sets = []
    for _, t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    smallest = {x: min(texts[i][0] for i in range(len(texts)) if label[i] == x) for x in label}
    want = sorted((texts[i][0], len(sets[i]), smallest[label[i]]) for i in range(len(texts)))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r.leads for r in found) == len(set(label))


def test_texts_are_sketched_a_thousand_at_a_time():
    texts = [f"made up text {i}" for i in range(2500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2500), "text_hash": range(2500), "text": texts})
    assert [len(b) for b in near_duplicates.sketched(2)(iter([batch]))] == [1000, 1000, 500]


def test_repeated_passages_match_a_scan_of_all_of_them(spark, texts):
    rows = [(i, t) for i, t in dict(texts).items()]
    found = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated(spark.createDataFrame(rows, DOCS)).collect()}
    seen: set[bytes] = set()
    for doc, text in sorted(rows):
        data = (text or "").encode()
        passages = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, p in enumerate(passages) if p in seen for k in range(50)}
        assert found[doc] == bytes(b for i, b in enumerate(data) if i not in gone)
        seen.update(passages)


def test_passages_of_very_many_documents_are_compared_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART_TEXTS", 20)
    monkeypatch.setattr(repeated_text, "GROUP_RUNS", 50)
    licence = sentence(8, 30)
    texts = [(i, f"{sentence(100 + i, 20)} {licence} {sentence(300 + i % 7, 20)}") for i in range(200)]
    test_repeated_passages_match_a_scan_of_all_of_them(spark, texts)
    runs = spark.range(1000).select(F.lit(5).cast("long").alias("name"), F.col("id").alias("text_hash"))
    shared = runs.select("text_hash", F.array("name").alias("names"))
    sizes = repeated_text.dealt(runs, repeated_text.common_names(shared), 20).groupBy("group").count().collect()
    assert sum(r["count"] for r in sizes) == 1000 and max(r["count"] for r in sizes) < 300


def test_only_the_first_of_equal_surroundings_is_compared(spark):
    """Near copies differ in their last words, so only the runs there have to be told apart."""
    texts = [(i, f"{sentence(9, 200)} {sentence(100 + i, 5)}") for i in range(60)]
    test_repeated_passages_match_a_scan_of_all_of_them(spark, texts)
    docs = spark.createDataFrame(texts, DOCS).withColumn("text_hash", F.xxhash64("text"))
    compared = repeated_text.shared_names(docs, 50).agg(F.sum(F.size("names"))).first()[0]
    assert 0 < compared < 60 * 5


def test_contamination_finds_whole_windows_only(spark):
    item = sentence(5, 20)
    part = " ".join(item.split()[3:16])
    docs = [(1, f"x, {part.upper()}!"), (2, " ".join(item.split()[:12])), (3, "É short item é"), (4, None), (None, item), (5, "é short item é")]
    items = spark.createDataFrame([("a", item), ("b", "é SHORT item é"), ("c", None), (None, "  ")], "item_id string, text string")
    marked = contamination.mark_contamination(spark.createDataFrame(docs, DOCS), items).collect()
    got = {r.doc_id: (r.contamination.n_words, r.contamination.n_hit) for r in marked}
    assert got == {1: (14, 13), 2: (12, 0), 3: (4, 0), 4: (0, 0), None: (20, 20), 5: (4, 4)}


def test_chat_round_trip_keeps_texts_that_look_like_marks(spark):
    # Made-up turns that quote the template's own control strings.
    said = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", r"a <\|im_end|> b"), (2, 0, None, None)]
    rows = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(rows)).collect()}
    assert [tuple(t) for t in back[1].turns] == [s[2:] for s in said[:2]]
    assert back[1].loss_text == said[1][3] and [tuple(t) for t in back[2].turns] == [("", "")]


def test_neighbours_reach_recall_and_order_ties_by_id(spark):
    data = np.random.default_rng(4).standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(i, data[0].tolist()) for i in range(600, 640)]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, block_rows=200).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for q in range(0, 640, 20):
        score = matrix @ matrix[q]
        score[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(ids[np.lexsort((ids, -score.round(9)))[:10]].tolist()))
    assert hits >= 0.9 * 320 and len(found) == 320
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(600, 610))


def test_language_of_held_out_texts(spark):
    words = {"xx": ["karu", "milo", "tesa"], "yy": ["bronk", "schtal", "wurf"]}
    rng = np.random.default_rng(0)
    make = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) for _ in range(12))
    labelled = spark.createDataFrame([(make(lang), lang) for lang in words for _ in range(20)], "text string, lang string")
    asked = [(make("xx"), "xx"), (make("yy"), "yy"), ("12 !", "und"), (None, "und"), ("wurfwurfbronk", "yy")]
    rows = language.identify(spark.createDataFrame(asked, "text string, want string"), language.train(labelled)).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in rows)


def test_scores_are_kept_for_at_most_a_hundred_thousand_unseen_words():
    model = language.Model(["xx", "yy"], [{"karu": 0}, {"k": 1}, {}, {}, {}, {}], np.log([[0.9, 0.1], [0.8, 0.2]]))
    scorer = language.Scorer(model)
    for start in range(0, 250_000, 50_000):
        letters = (np.base_repr(n, 26).translate(str.maketrans("0123456789", "QRSTUVWXYZ")) for n in range(start, start + 50_000))
        assert scorer.predict("k" + " k".join(letters))[0] == "xx"
    assert len(scorer) <= 100_001 and len(scorer.scores) == 100_002


def test_secrets_by_form_and_by_randomness(spark):
    # Made-up credentials.
    key, loose = "0123456789abcdef01234567", "q7Zk2Xv9Lp4Tn8Rb3Wd6"
    docs = [(i, f"é token = \"{key}\" and ordinary-words here") for i in range(5)]
    docs += [(8, None), (9, "password: abc"), (10, f"see {loose} now")]
    frame = spark.createDataFrame(docs, DOCS)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(frame, secret_scan.train_ratios(frame)).collect()}
    assert found[0] == [("assign", 2, 35), ("hex", 11, 35)] and found[8] == found[9] == []
    assert all(s[0] == "random" for s in found[10])


def test_personal_data_forms_and_contexts(spark):
    # Made-up addresses and numbers.
    docs = [(i, f"é write to badge holder user{i}@mail.example.com today") for i in range(25)]
    docs += [(30, "the badge holder X-99812-77 left"), (31, None), (32, "call +1 (555) 010-9999 or 10.0.0.300")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    assert found[0] == ["email"] and found[30] == ["context"] and found[31] == [] and found[32] == ["phone"]


def test_main_text_leaves_out_everything_beside_the_article():
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=x>menu</a></nav>"
        "<div class='ad'>buy</div><article><h1>Title &amp; more</h1><p>Short.<p>A  <b>bold</b>\nend.</article>"
        "<div id=comments><p>first!</div><footer>f</footer>"
    )
    assert main_text.main_text(page) == "Title & more Short. A bold end."
    assert main_text.main_text(None) == main_text.main_text("<p>") == ""
    loose = "<body><a href=x>home</a><p>" + "long text " * 20 + "</p><p>" + "and more " * 20 + "</p></body>"
    assert re.fullmatch(r"(long text )+(and more ?)+", main_text.main_text(loose))


def test_main_text_keeps_articles_inside_wrappers_and_below_telling_names():
    story = "<article><h1>Title</h1><h2 id='related-work'>Before</h2><p>One.</p><h2 id=social>After</h2><p>Two.</p></article>"
    for wrapper in ("div class='layout has-sidebar'", "div class=sidebar", "form"):
        page = f"<body><{wrapper}><p>menu</p>{story}</{wrapper.split()[0]}><div class=ad>buy</div></body>"
        assert main_text.main_text(page) == "Title Before One. After Two."
    replies = "<section id=comments><article>first!</article></section>"
    assert main_text.main_text(story.replace("</article>", replies + "</article>")) == "Title Before One. After Two."


def test_main_text_keeps_all_of_an_unmarked_article():
    assert main_text.main_text("<body><ul><li><a href=x>home</a></ul><div><h1>News</h1><p>It rains.</p></div>") == "News It rains."
    first, last = "long text " * 20 + "end.", "and more " * 30 + "end."
    links = "".join(f"<p><a href=x>link {i}</a></p>" for i in range(4))
    body = f"<h1>Title</h1><p>By Ann</p><p>3 May</p><p>{first}</p>{links}<p>{last}</p>"
    want = f"Title By Ann 3 May {first} link 0 link 1 link 2 link 3 {last}"
    for page in (f"<body>{body}</body>", f"<body><ul><li><a href=x>home</a></li></ul><div>{body}</div></body>"):
        assert main_text.main_text(page) == want
