"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
import sentencepiece

from paymatch.llm import repeated_text
from paymatch.llm.components import connected_components
from paymatch.llm.decontamination import find_leaks
from paymatch.llm.html_extraction import align, extract_main_text
from paymatch.llm.language_id import predict_language, train_language_id
from paymatch.llm.license_scan import FULL_TEXTS, NOTICES, notice_templates, scan_licenses
from paymatch.llm.near_duplicates import near_duplicates, parity_sketch
from paymatch.llm.quality import text_quality, train_quality
from paymatch.llm.sharding import shuffle_into_shards
from paymatch.llm.subword import PieceTransducer, encode_documents, read_vocabulary
from paymatch.llm.suffix_index import suffix_order
from paymatch.llm.tables import only_keys, text_key, without_keys
from paymatch.llm.topk_search import top_k

# Columns that the operators use themselves must not disturb them.
SCHEMA = "doc_id long, text string, text_key string, kept string, shard string, score string, _slot string"
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y", None, "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    base = [sentence(rng, 120) for _ in range(6)]
    passage = sentence(rng, 40)
    rows = [(k, t) for k, t in enumerate(base)]
    rows += [(10 + k, base[0]) for k in range(4)]
    for k in range(12):
        words = base[1].split()
        words[rng.randrange(120)] = f"changed{k}"
        rows.append((20 + k, " ".join(words)))
    rows += [(40 + k, f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}") for k in range(5)]
    rows += [(50, None), (51, ""), (52, "One"), (53, "one"), (54, " \t\n"), (55, "é" * 300), (56, "ab " * 100), (None, "no id here at all")]
    return rows + [rows[3], (None, None)]


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, texts):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, texts), 85).collect()}
    sets = [(i, shingles(t)) for i, t in texts]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    want = set()
    for k, (i, s) in enumerate(sets):
        ids = [sets[j][0] for j in range(len(sets)) if group[j] == group[k] and sets[j][0] is not None]
        least = min(ids) if ids and s else i
        want.add((i, len(s), least, i == least))
    assert got == want


def test_operators_accept_empty_tables(spark):
    empty = table(spark, [])
    assert near_duplicates(empty).count() == 0
    assert repeated_text.remove_repeated_text(empty).count() == 0
    assert shuffle_into_shards(empty, 3).count() == 0
    assert scan_licenses(empty, notice_templates(spark)).count() == 0
    assert find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert train_language_id(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_components_follow_long_paths(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, 200), (300, 200), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).distinct().collect())
    assert all(got[k] == 1 for k in range(2, 31)) and got[200] == got[300] == 100


def test_suffix_order_equals_sorting():
    rng = random.Random(2)
    for _ in range(100):
        strings = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randrange(10))) for _ in range(rng.randrange(1, 7))]
        owner, length, common = suffix_order(strings)
        found = [strings[o][len(strings[o]) - n :] for o, n in zip(owner, length)]
        assert found == [s for s, _ in sorted((t[k:], i) for i, t in enumerate(strings) for k in range(len(t) + 1))]
        assert all(os.path.commonprefix([a, b]) == b[:n] for a, b, n in zip(found, found[1:], common[1:]))


@pytest.mark.parametrize("most_indexed", [10**6, 1])
def test_repeated_text_equals_comparing_all_windows(spark, texts, monkeypatch, most_indexed):
    monkeypatch.setattr(repeated_text, "MAX_INDEXED", most_indexed)
    rows = {i: t for i, t in texts if i is not None}
    seen, want = set(), {}
    for i in sorted(rows):
        data = (rows[i] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(data) else 0, kept)
    found = repeated_text.remove_repeated_text(table(spark, rows.items())).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert hashlib.sha256(want[10][3]).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_shards_hold_every_record_once(spark, texts):
    rows = shuffle_into_shards(table(spark, texts), 7, bucket_bytes=2000).collect()
    key = lambda i, t: (i is None, i or 0, zlib.crc32((t or "").encode()))
    assert sorted(key(r.doc_id, r.text) for r in rows) == sorted(key(*r) for r in texts)
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    again = shuffle_into_shards(table(spark, texts).repartition(3), 7, bucket_bytes=2000).collect()
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in again} == {(r.doc_id, r.text, r.shard, r.slot) for r in rows}


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(size=(60, 5)).round(1))]
    rows += [(60 + k, rows[3][1]) for k in range(15)] + [(80, None), (81, [1.0, None]), (82, [float("nan")]), (83, [float("inf")]), (84, []), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()}
    whole = {i: np.floor(1024 * np.float64(np.float32(v))).astype(int) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for q in (0, 20, 40, 60):
        best = sorted((-int(whole[q] @ v) if len(v) else 0, i) for i, v in whole.items() if i != q)[:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, -s) for s, i in best]


def test_licenses_are_found_in_lines(spark):
    rows = [(1, "Some text here.\nReleased under the MIT License."), (2, "licensed under cc by-nc 4.0"), (3, "The license plate was red."), (4, None), (5, "")]
    found = scan_licenses(table(spark, rows), notice_templates(spark)).collect()
    assert {(r.doc_id, r.line_no, r.license) for r in found if r.line_no} == {(1, 2, "MIT")}
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "CC-BY-NC-4.0")}


def test_licenses_are_found_in_wrapped_and_longer_texts(spark):
    notices = dict(NOTICES[::-1])
    filler = " ".join(WORDS * 5)
    header = "\n".join(f" * {line}" for line in textwrap.wrap(notices["GPL-3.0-or-later"], 60))
    rows = [(1, f"int x;\n/*\n{header}\n */\n{filler}"), (2, f"{filler}. Released under the MIT License. {filler}")]
    rows += [(10 + k, f"{filler}\n{text}") for k, (_, text) in enumerate(FULL_TEXTS)]
    found = {(r.doc_id, r.line_no, r.license) for r in scan_licenses(table(spark, rows), notice_templates(spark)).collect()}
    assert {(1, 3, "GPL-3.0-or-later"), (2, 0, "MIT")} == {r for r in found if r[0] < 10}
    assert {(10 + k, name) for k, (name, _) in enumerate(FULL_TEXTS)} <= {(i, name) for i, _, name in found}


def test_license_scores_equal_trying_all_stretches(spark):
    rng = random.Random(8)
    notice = next(text for name, text in NOTICES if name == "ISC")
    words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    pairs = lambda found: set(zip(found, found[1:]))
    rows = []
    for k in range(16):
        text = [w for w in words if rng.random() > k / 300]
        for extra in range(k // 2 if k < 15 else len(words)):
            text.insert(rng.randrange(len(text)), f"other{extra}")
        rows.append((k, f"{sentence(rng, 15)} {' '.join(text)} {sentence(rng, 15)}"))
    found = {r.doc_id: r.score for r in scan_licenses(table(spark, rows), notice_templates(spark, (("ISC", notice),))).collect()}
    for k, text in rows:
        held = text.split()
        best = max(
            2 * len(pairs(held[a:b]) & pairs(words)) / (len(pairs(held[a:b])) + len(pairs(words)))
            for a in range(len(held)) for b in range(a + 2, len(held) + 1)
        )
        assert (k in found) == (best >= 0.8) and (k not in found or 0.8 <= found[k] <= best + 1e-9)
    assert found[0] == 1 and 3 < len(found) < 15


def test_main_text_leaves_out_page_furniture(spark):
    page = "<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>Caf&eacute;</h1><p>One <b>two</b>\n three<p>Four</article><div class='comments'>Nice!</div><footer>f</footer></body>"
    plain = "<div><p>Menu of all pages</p><p>Own words {}</p></div><script>var a='<p>no</p>'</script>"
    rows = [(1, "http://a.example/1", page), (2, "http://b.example/1", plain.format("x")), (3, "http://b.example/2", plain.format("y")), (4, None, None), (5, "", "<p"), (None, "http://a.example/2", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Café\n\nOne two three\n\nFour", 2: "Own words x", 3: "Own words y", 4: "", 5: "<p", None: ""}


def test_templates_are_learned_from_all_pages_of_a_host(spark):
    page = "<div class='old'><p>Menu</p><h2>{}</h2><ul><li>{}</li></ul><p>{}</p></div>"
    second = "<section><p>Other menu</p><p>{}</p></section>"
    sides = "<article><p>{}</p></article><article><p>{}</p></article><article><p>Offer</p></article>"
    pages = [page.format("Shared", "same", "one"), page.format("Shared", "same", "two")]  # near copies
    pages += [page.format(f"Title {k}", f"item {k}", f"text {k}") for k in range(4)] + [second.format(k) for k in "xyz"]
    rows = [(k, "http://a.example/", p) for k, p in enumerate(pages)]
    rows += [(20 + k, "http://b.example/", sides.format(f"a{k}", f"b{k}")) for k in range(2)]
    got = {r.page_id: r.text.split("\n\n") for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {0: ["Shared", "same", "one"], 1: ["Shared", "same", "two"]} | {k + 2: [f"Title {k}", f"item {k}", f"text {k}"] for k in range(4)}
    assert got == want | {6: ["x"], 7: ["y"], 8: ["z"], 20: ["a0", "b0"], 21: ["a1", "b1"]}


def test_names_around_and_within_an_article_do_not_remove_it(spark):
    page = (
        "<body class='has-sidebar comments-open'><div class='sidebar'><article><p>Own</p><section class='social-policy'><p>Policy</p></section>"
        "<p id='menu'>Menu of the day</p><div class='share-buttons'>Share</div></article></div><div class='comments'><article><p>Nice!</p></article></div></body>"
    )
    plain = "<body class='comments-open'><p>Only text</p><div id='related-posts'>More</div></body>"
    rows = [(1, "http://a.example/", page), (2, "http://b.example/", plain)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "Own\n\nPolicy\n\nMenu of the day", 2: "Only text"}


def test_alignment_matches_as_many_nodes_as_trying_all():
    rng = random.Random(6)

    def grow() -> list[tuple[int, int]]:
        return [(-1, 0)] + [(rng.randrange(k), rng.randrange(2)) for k in range(1, rng.randrange(2, 9))]

    def below(tree, node):
        return [k for k, (parent, _) in enumerate(tree) if parent == node]

    def most(s, t, xs, ys):
        if not xs or not ys:
            return 0
        both = 1 + most(s, t, below(s, xs[0]), below(t, ys[0])) + most(s, t, xs[1:], ys[1:]) if s[xs[0]][1] == t[ys[0]][1] else 0
        return max(both, most(s, t, xs[1:], ys), most(s, t, xs, ys[1:]))

    for _ in range(300):
        s, t = grow(), grow()
        found = align(s, t)
        assert len(found) == len(set(found.values())) == most(s, t, [0], [0])
        assert all(s[a][1] == t[b][1] and (not a or found[s[a][0]] == t[b][0]) for a, b in found.items())


def test_optional_boxes_are_told_from_content_by_alignment(spark):
    # Every page has paragraphs at the same path; only some have the notice before the heading.
    box, rest = "<div><p>Closed on Mondays</p><h2>{0}</h2><p>Text {0}</p></div>", "<div><h2>{0}</h2><p>Text {0}</p></div>"
    rows = [(k, "http://a.example/", (box if k < 6 else rest).format(k)) for k in range(10)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {k: f"{k}\n\nText {k}" for k in range(10)}


def test_menus_are_left_out_at_any_depth(spark):
    page = "<div>" * 70 + "<p>Text</p><nav>Home</nav>" + "</div>" * 70
    found = extract_main_text(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string"))
    assert [r.text for r in found.collect()] == ["Text"]


def test_subwords_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = read_vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)
    machine = PieceTransducer(vocabulary)
    for text in [t or "" for _, t in texts] + ["  two  spaces ", "\n\n\tx = 1\n", "日本語 🙂", "a" * 200, "https://example.com/?q=1234567"]:
        assert machine.encode(text) == library.encode(text)
        assert machine.decode(machine.encode(text)) == text
    rows = encode_documents(table(spark, texts), vocabulary).collect()
    assert len(rows) == len(texts) and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)


def test_leaks_are_found_and_others_left(spark, texts):
    rng = random.Random(9)
    items = [(k, f"{sentence(rng, 20)}. {sentence(rng, 8)}.") for k in range(5)] + [(8, None), (9, "")]
    words = items[1][1].split()
    edited = " ".join("other" if k % 9 == 4 else w for k, w in enumerate(words))
    rows = texts + [(90, f"{sentence(rng, 50)} {items[0][1]} {sentence(rng, 50)}"), (91, f"{sentence(rng, 20)} {edited}")]
    found = find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(90, 0), (91, 1)}


def test_leaks_of_long_passages_are_found(spark, texts):
    long = " ".join(f"term{k}" for k in range(400)) + "."
    rows = texts + [(90, f"{sentence(random.Random(3), 50)} {long}")]
    found = find_leaks(table(spark, rows), spark.createDataFrame([(1, long)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.ordered_share) for r in found] == [(90, 1, 1.0)]


def test_leaks_are_found_beside_fragments_of_the_passage(spark, texts):
    rng = random.Random(3)
    start, end = (" ".join(f"{part}{k}" for k in range(16)) for part in ("start", "end"))
    whole = f"{start}. {end}."
    rows = texts + [(90, f"{whole} {sentence(rng, 100)} {start} {sentence(rng, 100)} {end}"), (91, f"{start} {sentence(rng, 100)} {end}")]
    found = find_leaks(table(spark, rows), spark.createDataFrame([(1, whole)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.ordered_share) for r in found] == [(90, 1, 1.0)]


def test_classifiers_on_held_out_rows(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    weights = train_quality(docs.where("doc_id % 5 <> 0"), labels.selectExpr("doc_id", "quality AS label"))
    scored = docs.where("doc_id % 5 = 0").withColumn("score", text_quality("text", weights)).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in scored]) > 0.9
    model = train_language_id(docs.where("doc_id % 4 <> 0"))
    found = predict_language(docs.where("doc_id % 4 = 0"), model, ["lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = predict_language(table(spark, [(1, None), (2, ""), (3, "123 !"), (4, "x")]), model, ["doc_id"]).collect()
    assert [r.lang_pred == "und" for r in sorted(odd)] == [True, True, True, False]


def test_rows_are_kept_or_dropped_by_key(spark, texts):
    docs = table(spark, texts)
    gone = docs.where("doc_id < 15 OR doc_id IS NULL").select("doc_id", text_key(docs["text"]).alias("text_key"))
    assert only_keys(docs, gone).count() + without_keys(docs, gone).count() == len(texts)
    assert {r.doc_id for r in without_keys(docs, gone).collect()} == {i for i, _ in texts if i is not None and i >= 15}


def test_parity_sketches_never_rule_out_a_pair_that_is_similar():
    rng = np.random.default_rng(5)
    for size in (1, 7, 40, 150, 3000):
        whole = rng.integers(0, 2**63, size, np.uint64)
        for cut in {0, 1, size // 20, size // 2}:
            other = np.concatenate([whole[cut:], rng.integers(0, 2**63, cut, np.uint64)])
            differ = np.bitwise_count((parity_sketch(whole) ^ parity_sketch(other)).view(np.uint64)).sum()
            assert differ <= len(np.setxor1d(whole, other))
