"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from wattlake.llm import (exact_dedup, language, line_dedup, mixing, nearest, page_text, sentencepiece_codec,
                          shingle_join, suffix_dedup, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n)]


BASE = made_up_words(1, 120)
PASSAGE = made_up_words(2, 60)
TEXTS = {
    1: " ".join(BASE), 2: " ".join(BASE), 3: " ".join([*BASE[:60], "other", *BASE[61:]]), 4: " ".join(made_up_words(3, 90)),
    5: None, 6: "", 7: " \t\n", 8: "one two", 9: "ONE two", 10: " ".join([*made_up_words(4, 50), *PASSAGE, *made_up_words(5, 40)]),
    11: " ".join([*PASSAGE, *made_up_words(6, 70)]), 12: " ".join(made_up_words(7, 30_000)), 13: "ünï çödé  double  blanks\nand lines\n",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", f"s{i % 3}" if i != 4 else None, "clash", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, size int")


@pytest.fixture(scope="module")
def model() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_exact_duplicates(docs):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, bucket_rows=1).collect()}
    assert len(got) == len(TEXTS)
    for i, text in TEXTS.items():
        same = [j for j, other in TEXTS.items() if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_shared_lines_keep_the_last_holder(spark):
    line = "This made-up line is long enough to be looked at."
    texts = {i: f"own {i}\n  {line.upper() if i % 2 else line}\t\nend" for i in range(1, 6)} | {6: None, 7: "short\nshort"}
    got = {r.doc_id: r for r in line_dedup.shared_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [got[i].n_dropped for i in range(1, 8)] == [1, 1, 1, 1, 0, 0, 0]
    assert got[1].text == "own 1\nend" and got[5].text == texts[5] and got[6].text == ""
    assert [tuple(run) for run in got[1].keep][0] == (0, 1) and got[6].n_lines == 1


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in TEXTS.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = shingle_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_edited_copies_match_all_pairs(spark, seed):
    """Families whose members are near their original, just too far from it, or edited copies of such a copy."""
    rng = random.Random(seed)

    def edited(words: list[str], share: float) -> list[str]:
        changed = [w if rng.random() > share else rng.choice(["", f"new{rng.random()}", f"{w} {w}"]) for w in words]
        return [w for w in changed if w]

    texts = []
    for family in range(3):
        first = made_up_words(600 + 10 * seed + family, 150)
        copies = [edited(first, rng.choice([0.01, 0.02, 0.03, 0.04, 0.05])) for _ in range(60)]
        texts += [first, *copies, *(edited(rng.choice(copies), 0.02) for _ in range(40))]
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group)) and 6 < len(set(group)) < 250


def test_a_text_without_doc_id_links_its_neighbours(spark):
    words = made_up_words(500, 200)
    rows = [(1, words[:160]), (None, words[12:172]), (None, words[12:172]), (2, words[24:184])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    assert [r.component_id for r in shingle_join.near_duplicates(docs).collect()] == [1] * 4


def test_repeated_passages_cover_the_shared_words(docs):
    got = {(r.doc_id, r.start, r.end, r.repeat_of) for r in suffix_dedup.repeated_passages(docs).collect()}
    assert {(10, 50, 110, 11), (11, 0, 60, 10), (1, 0, 120, 2), (2, 0, 120, 1)} <= got
    assert {g[0] for g in got} == {1, 2, 3, 10, 11}


def test_repeated_passages_name_the_first_copy(spark):
    words = lambda seed, n: made_up_words(100 + seed, n)
    one, two = words(1, 60), words(2, 60)
    texts = {i: [*words(10 + i, 45), *one, *words(200 + i, 45)] for i in range(30, 70)}
    texts |= {3: [*words(3, 45), *one], 10: [*one, *two], 20: [*words(4, 20), *two]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.repeat_of) for r in suffix_dedup.repeated_passages(docs).collect()}
    assert got == ({(i, 45, 105, 3) for i in range(30, 70)} | {(3, 45, 105, 10), (10, 0, 60, 3), (10, 60, 120, 20), (20, 20, 80, 10)})


def test_every_place_of_a_repeated_passage_is_found(spark):
    notice = " ".join(made_up_words(301, 60))
    long = " ".join(f"{notice} {' '.join(made_up_words(310 + i, 50))}" for i in range(5))
    docs = spark.createDataFrame([(1, notice), (2, long)], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.repeat_of) for r in suffix_dedup.repeated_passages(docs).collect()}
    assert got == {(1, 0, 60, 2)} | {(2, 110 * i, 110 * i + 60, 1) for i in range(5)}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(800)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got, again = mix.collect(), mix.collect()
    assert {(r.doc.doc_id, r.taken) for r in got} == {(r.doc.doc_id, r.taken) for r in again}
    assert all(r.taken <= 2 * r.size for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.doc.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5


def made_up_mix(spark, rows):
    return mixing.mix_sources(spark.createDataFrame([(i, " ".join(["w"] * n), s) for i, n, s in rows], "doc_id long, text string, source string")).collect()


def test_equal_rows_are_drawn_one_by_one(spark):
    got = made_up_mix(spark, [(7, 10, "a")] * 1000)
    assert got[0].target == 15_000 and abs(sum(r.taken for r in got) - 15_000) <= 10 and {r.copies for r in got} == {1, 2}


def test_targets_and_longer_documents(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([1, 4, 30, 200]), source) for i, source in enumerate(["a"] * 300 + ["b"] * 900 + ["c"] * 600)]
    got = made_up_mix(spark, rows)
    sizes = {s: sum(n for _, n, own in rows if own == s) for s in "abc"}
    targets, left, weights = {}, 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "c": 2}
    while weights:  # fill one source after the other
        level = left / sum(weights.values())
        full = [s for s in weights if level * weights[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] if full else level * weights[s] for s in full or weights}
        left -= sum(targets[s] for s in full)
        weights = {s: w for s, w in weights.items() if full and s not in full}
    for source in "abc":
        own = [r for r in got if r.doc.source == source]
        assert own[0].target == pytest.approx(targets[source]) and abs(sum(r.taken for r in own) - targets[source]) <= 5
    mean = lambda n: np.mean([r.copies for r in got if r.doc.source == "b" and r.size == n])
    assert mean(1) < mean(30) < mean(200) <= 2


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    words = {"aa": ["aba", "abba", "baab"], "bb": ["xyz", "zyx", "yyxz"]}
    rows = [(i, " ".join(rng.choices(words[x], k=12)), x) for i in range(60) for x in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !?", "bb"), (None, "aba abba", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[90].lang_pred == got[91].lang_pred == "und" and got[None].lang_pred == "aa"


def test_tokens_match_the_library_encoder(docs, model):
    import sentencepiece
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentencepiece_codec.encode(docs, model)
    assert encoded.columns == ["doc_id", "lang", "source", "key", "size", "ids"]
    want = {i: encoder.encode(t or "") for i, t in TEXTS.items()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()} == {i: len(t) for i, t in want.items()}
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode(encoded, model).collect()} == {i: t or "" for i, t in TEXTS.items()}


def test_page_text(spark):
    pages = {
        1: "<nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<b>three</b><div class='ad'>Buy</div><p>end</article><footer>x</footer>",
        2: None, 3: "<p>only here</p><p>this site says the same eight words every time</p>",
        4: "<script>var a='</p>'</script><p>this site says the same eight words every time</p><p>and this</p>"}
    rows = [(i, "http://made.up/" + str(i), h) for i, h in pages.items()]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none twothree\nend", 2: "", 3: "only here", 4: "and this"}


def test_page_text_does_not_depend_on_the_size_of_a_host(spark):
    notice = "this made up notice stands on two pages of the site"
    rows = [(i, f"http://made.up/{i}", f"<p>{' '.join(made_up_words(400 + i, 30))}</p>" + f"<p>{notice}</p>" * (i in (3, 17))) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    small, large = ({r.page_id: (r.text, r.n_other) for r in page_text.main_text(pages, slice_chars=n).collect()} for n in (8_000_000, 100))
    assert small == large and small[3] == (" ".join(made_up_words(403, 30)), 30)


def test_repeats_of_a_large_host_are_found_in_parts_of_its_suffix_array(spark):
    rng = random.Random(8)
    texts = [[rng.choice("abc") for _ in range(rng.randint(0, 40))] for _ in range(60)]  # made up: short words, so that many runs come back
    texts += [texts[7]]
    column = pa.array([" ".join(t) for t in texts])
    runs = lambda t: {tuple(t[i:i + 5]) for i in range(len(t) - 4)}
    homes, found = {}, {i: set() for i in range(len(texts))}
    names = {int(page_text.word_hashes(np.frombuffer(c.encode(), np.uint8), np.array([0, 1]))[0][0]): c for c in "abc"}
    for rows, seeds, pieces in page_text.run_pieces(column, 5):
        for row, seed, piece in zip(rows, seeds, pieces.to_pylist()):
            for x in runs([names[w] for w in np.frombuffer(piece, np.uint64).tolist()]):
                assert homes.setdefault(x, seed) == seed
                found[row].add(x)
    assert found == {i: runs(t) for i, t in enumerate(texts)}

    pages = spark.createDataFrame([(i, f"http://made.up/{i}", f"<p>{' '.join(t)}</p>") for i, t in enumerate(texts)], "page_id long, url string, html string")
    held = [runs(t) for t in texts]
    for r in page_text.main_text(pages, run=5, slice_chars=300).collect():
        text, gone = texts[r.page_id], set()
        for i in range(len(text) - 4):
            if any(tuple(text[i:i + 5]) in h for j, h in enumerate(held) if j != r.page_id):
                gone |= {*range(i, i + 5)}
        left = [w for i, w in enumerate(text) if i not in gone]
        assert (r.n_other, r.text) == (len(left), " ".join(left or text))


def test_article_sections_with_telling_names_stay():
    page = """<div id="related-links">gone</div><article><h2 id="related-work">Related work</h2><section id="comments-on-the-method" class="share-price">All
        of it</section><p id="notice">stays</p><div class="box related">gone</div><div role="navigation">gone</div></article>"""
    assert page_text.page_blocks(page) == (["Related work", "All of it", "stays"], [])


@pytest.mark.parametrize("page, text", [
    ("<article><p class='ad'>Buy<p>Text one<p>Text two</article>", ["Text one", "Text two"]),
    ("<article><ul><li class='ad'>x<ul><li>y</ul>z<li>one</ul>two</article>", ["one", "two"]),
    ("<article><table><tr><td class='ad'>x<table><tr><td>y</table>z<td>keep</table></article>", ["keep"]),
    ("<article><a title=it's>one</a> two <p>don't</article>", ["one two", "don't"]),
    ("<article><p title=\"x\"\">t<p title='a < b > c'>m</article>", ["t", "m"]),
    ("<section id='comments'><article class='comment'>c</article></section><article>text</article>", ["text"]),
    ("<aside><article>teaser</article></aside><article>text</article>", ["text"]),
    ("<article>text<div class='comment-list'>c</div><div class='share-buttons'>s</div></article>", ["text"]),
    ("<div class='ad'>never closed<article>text</article>", ["text"]),
])
def test_parts_beside_the_article(page, text):
    assert page_text.page_blocks(page) == (text, [])


@pytest.mark.parametrize("tag", ["<p ", "<p title=\"", "<a href=\"x>", "<b>", "<p class='a'>"])
def test_open_tags_take_linear_time(tag):
    start = time.process_time()
    page_text.page_blocks(tag * 100_000)
    assert time.process_time() - start < 1.5


def test_copied_pages_keep_their_text(spark):
    text = " ".join(made_up_words(500, 40))
    rows = [(i, f"http://made.up/{i}", f"<p>{t}</p>") for i, t in enumerate([text, text, text + " and more than that"])]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")).collect()}
    assert got[0] == got[1] == text and got[2]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 24)).astype(np.float32))]
    rows += [(300 + i, rows[0][1]) for i in range(30)] + [(400, None), (401, [0.0] * 24), (402, [float("nan")] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    x = {i: np.array(v) for i, v in rows[:330]}
    for q in range(0, 330, 20):
        want = sorted((-float(x[q] @ v), i) for i, v in x.items() if i != q)[:20]
        found = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(found) == 20 and len(set(found) & {i for _, i in want}) >= 18


def test_vectors_with_other_numbers_of_components_find_each_other(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(6)] + [(10 + i, [1.0, 2.0, float(i)]) for i in range(4)] + [(20, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.nearest(vectors, vectors.filter("vec_id in (5, 10, 20)"), k=2).collect()}
    assert got == {(5, 1, 4, 31.0), (5, 2, 3, 25.0), (10, 1, 11, 5.0), (10, 2, 12, 5.0)}


def test_nearest_vectors_of_unequal_length(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 24))
    own = rng.integers(0, 20, 2000)
    x = ((centres[own] + 0.5 * rng.standard_normal((2000, 24))) * np.exp(rng.standard_normal(20))[own][:, None]).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in nearest.nearest(vectors, vectors.filter("vec_id % 40 = 0"), list_size=100).collect()}
    scores = x[::40].astype(np.float64) @ x.T
    scores[np.arange(50), np.arange(0, 2000, 40)] = -np.inf
    want = {(40 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:20]}
    assert len(got & want) >= 0.97 * len(want)


def test_empty_tables(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (exact_dedup.exact_duplicates(docs), line_dedup.shared_lines(docs), shingle_join.near_duplicates(docs),
                   suffix_dedup.repeated_passages(docs), mixing.mix_sources(docs), language.identify(docs, language.learn(docs)),
                   sentencepiece_codec.encode(docs, model), token_counts.count_tokens(docs, model), page_text.main_text(pages),
                   nearest.nearest(vectors, vectors)):
        assert result.collect() == []


def test_code_lengths_follow_the_escape_rule():
    trees = language.fit({"aa": [b"abab"]}, 1)
    data = np.frombuffer(b"ab", np.uint8)
    # "abab\n" has 5 bytes of 3 kinds; after "a" only "b" follows, twice.
    assert trees.code_lengths(data, np.array([0, 2]))[0, 0] == pytest.approx(-np.log2(2 / 8) - np.log2(2 / 3), abs=1e-5)
