"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, people, numbers and pages are made up for the tests.
"""

import base64
import hashlib
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabwise.llm import decontamination, language, main_text, near_dedup, private_data, quality, tokens, toxicity, vector_dedup, web_archive
from cabwise.llm.words import hashed_words

WORDS = [f"{a}{b}{c}" for a in ("bo", "ka", "li", "mu") for b in ("ra", "se", "ti") for c in ("n", "l", "s", "m", "x")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "x"), (None, "no id here"), (5, "é" * 50_000), (6, "same text"), (6, "same text"), (7, "same text")]


# Columns that operators also use inside, or return.
CLASHING = "doc_id long, text string, digest string, key int, term string, base string, spans string, score int, ids int, component int"


def clashing(spark, rows):
    return table(spark, [(*row, "d", 1, "t", "b", "s", 2, 3, 4) for row in rows], CLASHING)


def test_words_hash_alike_wherever_they_stand():
    owner, hashes = hashed_words([b"One two", b"", b"two, ONE!"])
    assert owner.tolist() == [0, 0, 2, 2] and hashes[0] == hashes[3] and hashes[1] == hashes[2] != hashes[0]


def test_near_duplicates_equal_brute_force(spark):
    rows = []
    for group in range(12):
        words = prose(group, 120).split()
        for copy in range(6):
            changed = list(words)
            for k in range(copy // 2):
                changed[20 + 37 * k] = f"new{copy}{k}"
            rows.append((group * 10 + copy, " ".join(changed)))
    shingles = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in rows}
    parent = {i: i for i in shingles}
    for _ in shingles:
        for a in shingles:
            for b in shingles:
                if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(table(spark, rows)).collect()}
    assert got == parent


def test_blocks_link_what_is_similar():
    cells = [np.arange(100, dtype=np.uint32), np.arange(5, 105, dtype=np.uint32), np.arange(60, 160, dtype=np.uint32), np.zeros(1, np.uint32)]
    similar = near_dedup.similar_texts([c.tobytes() for c in cells], 0.8)
    assert similar[0].tolist() == [True, True, False, False]
    assert near_dedup.weighted_jaccard([cells[0].tobytes()], [cells[1].tobytes()])[0] == pytest.approx(95 / 105)


def test_dropping_near_duplicates_keeps_odd_rows(spark):
    kept = near_dedup.drop_near_duplicates(clashing(spark, ODD))
    assert kept.columns[:3] == ["doc_id", "text", "digest"]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "3", "4", "5", "6", "None"]
    assert near_dedup.drop_near_duplicates(table(spark, [])).isEmpty()


def test_toxicity_orders_grades(spark):
    rows = [(i, prose(i, 60) + [" fine", " rude awful", " rude vile hateful"][i % 3]) for i in range(240)]
    docs = table(spark, rows)
    model = toxicity.learn_toxicity(docs, table(spark, [(i, i % 3) for i in range(180)], "doc_id long, grade int"))
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    got = toxicity.grade_toxicity(docs.where("doc_id >= 180"), model).collect()
    assert np.mean([round(r["severity"]) == r["doc_id"] % 3 for r in got]) > 0.95
    assert toxicity.grade_toxicity(table(spark, ODD), model).where("severity between 0 and 2").count() == len(ODD)
    untaught = toxicity.learn_toxicity(docs, table(spark, [], "doc_id long, grade int"))
    assert toxicity.grade_toxicity(docs, untaught).where("severity > 1e-9").isEmpty()


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://b.example/x", "<p>ü\r\n\r\nWARC/1.1</p>"), (1, None, None), (2, "http://a.example/", ""), (9, "http://www.a.example/", "<p>ü\r\n\r\nWARC/1.1</p>")]
    web_archive.write_archives(table(spark, pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    index = web_archive.read_index(spark, str(tmp_path / "warc")).collect()
    assert [r["url_key"] for r in index] == sorted(r["url_key"] for r in index)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in index}
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h in pages}
    size = len(pages[0][2].encode())
    assert got == {3: (size, digest[3], "response", None), 9: (size, digest[9], "revisit", 3), 1: (0, digest[1], "response", None), 2: (0, digest[2], "revisit", 1)}


def test_runs_merge_in_order():
    entries = [(k, "t", n, None, None, None, 0, "", f"run{n % 5}", n) for n, k in enumerate(random.Random(1).choices("abcdef", k=200))]
    runs = [sorted((e for e in entries if e[8] == f"run{r}"), key=lambda e: (e[0], e[2])) for r in range(5)]
    assert list(web_archive.merge_runs([*runs, []])) == sorted(entries, key=lambda e: (e[0], e[2]))
    assert list(web_archive.merge_runs([])) == []


def test_private_data_is_found_and_masked(spark):
    text = "Mail: 😀 ann.lee@mail.example, 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111, call +1 (555) 010-9999."
    docs = clashing(spark, [(1, text), (2, None), (3, ""), (4, "1 2 3 @ . + no data"), (4, "1 2 3 @ . + no data")])
    found = private_data.find_private_data(docs)
    rows = found.select("doc_id", "key", private_data.spans_text(found["base"]).alias("s"), private_data.masked(found["text"], found["spans"]).alias("m")).collect()
    want = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in [("email", "ann.lee@mail.example"), ("ip", "10.0.0.1;"[:-1] + ";"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]).replace(
        f"ip:{text.index('10.0.0.1;')}:{text.index('10.0.0.1;') + 9}", f"ip:{text.index('10.0.0.1;')}:{text.index('10.0.0.1;') + 8}"
    )
    first = next(r for r in rows if r["doc_id"] == 1)
    assert len(rows) == 5 and first["s"] == want and first["key"] == 1
    assert first["m"] == "Mail: 😀 [EMAIL], 10.0.0.256 or [IP]; card [CARD], call [PHONE]."


def test_long_texts_are_searched_and_masked_in_seconds(spark):
    address = "Ü{}.😀 lee{}@mail.example; "
    text = "".join(address.format(k, k) for k in range(60_000))
    found = private_data.find_private_data(table(spark, [(1, text), (2, "x" * 40_000 + " a@b.example " + "y" * 40_000)]))
    started = time.monotonic()
    rows = {r["doc_id"]: r for r in found.select("doc_id", "base", private_data.masked(found["text"], found["spans"]).alias("m")).collect()}
    assert time.monotonic() - started < 60
    assert all(text[s["start"] : s["end"]] == s["value"] == f"lee{k}@mail.example" for k, s in enumerate(rows[1]["base"])) and len(rows[1]["base"]) == 60_000
    assert rows[1]["m"] == "".join(f"Ü{k}.😀 [EMAIL]; " for k in range(60_000))
    assert rows[2]["m"] == "x" * 40_000 + " [EMAIL] " + "y" * 40_000


def test_a_span_across_blocks_is_masked_once(spark, monkeypatch):
    monkeypatch.setattr(private_data, "TEXT_BLOCK", 7)
    text = "to ann.lee@mail.example, 10.0.0.1 and on"
    found = private_data.find_private_data(table(spark, [(1, text), (2, "")]))
    got = {r[0]: r[1] for r in found.select("doc_id", private_data.masked(found["text"], found["spans"])).collect()}
    assert got == {1: "to [EMAIL], [IP] and on", 2: ""}


def test_terms_that_disclose_an_entity_are_found(spark):
    rows = [(i, f"{prose(i, 30)} {WORDS[i % 50]} Quillfeather {WORDS[i % 47]} q@mail.example {prose(i + 500, 30)}") for i in range(40)]
    rows += [(100 + i, prose(1000 + i, 400)) for i in range(40)]
    found = private_data.find_private_data(table(spark, rows)).where("doc_id < 40")
    terms = {(s["kind"], s["value"].lower()) for r in found.collect() for s in r["spans"]}
    assert terms == {("email", "q@mail.example"), ("term", "quillfeather")}


def test_terms_are_found_in_one_template_and_despite_copies(spark):
    rows = [(i, f"{prose(i, 30)} ask Quillfeather at q@mail.example {prose(i + 500, 30)}") for i in range(40)]
    rows += [(40 + i, f"{prose(7, 30)} Onceonly ask Quillfeather at q@mail.example {prose(8, 30)}") for i in range(200)]
    rows += [(1000 + i, f"{prose(1000 + i, 200)} ask at {prose(2000 + i, 200)} at ask") for i in range(200)]
    found = private_data.find_private_data(table(spark, rows)).where("doc_id < 240").collect()
    assert {tuple(sorted((s["kind"], s["value"].lower()) for s in r["spans"])) for r in found} == {(("email", "q@mail.example"), ("term", "quillfeather"))}


def test_a_name_beside_addresses_seen_once_is_found(spark):
    # People and addresses are made up for the test.
    rows = [(i, f"{prose(i, 40)} write to Quillfeather at box{i}@mail{i}.example {prose(i + 500, 40)}") for i in range(30)]
    rows += [(100 + i, f"{prose(i + 100, 60)} write to box{i}@post{i}.example at {prose(i + 700, 40)}") for i in range(60)]
    rows += [(1000 + i, f"{prose(1000 + i, 200)} write at to {prose(2000 + i, 200)}") for i in range(300)]
    found = private_data.find_private_data(table(spark, rows)).collect()
    terms = {s["value"].lower() for r in found for s in r["spans"] if s["kind"] == "term"}
    assert terms == {"quillfeather"}


def test_languages_are_told_apart(spark):
    alphabets = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "éèàôûüst"}
    def text(lang, seed):
        r = random.Random(f"{lang}{seed}")
        return " ".join("".join(r.choices(alphabets[lang], k=5)) for _ in range(40))
    model = language.learn_languages(table(spark, [(lang, text(lang, n)) for lang in alphabets for n in range(40)] + [(None, "x"), ("aa", None)], "lang string, text string"))
    docs = table(spark, [(lang, text(lang, 1000 + n), 5) for lang in alphabets for n in range(10)] + [("und", None, 5), ("und", "12 !", 5)], "lang string, text string, score int")
    got = language.identify_languages(docs, model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got) and len(got) == 32
    untaught = language.learn_languages(table(spark, [], "lang string, text string"))
    assert {(r["lang_pred"], r["score"]) for r in language.identify_languages(docs, untaught).collect()} == {("und", 0.0)}


def test_a_hundred_languages():
    grams = np.arange(100 * 200, dtype=np.uint64)
    model = language.LanguageFilter.of([f"l{k}" for k in range(100)], grams, np.arange(100 * 200) // 200)
    masks = model.languages_of(grams)
    assert all(language.has_bit(masks, k)[200 * k : 200 * k + 200].all() for k in range(100))
    assert np.mean([language.has_bit(masks, k).sum() for k in range(100)]) < 220


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(30, 16)), 20, axis=0)
    vectors = centres + rng.normal(size=centres.shape) * np.repeat(rng.uniform(0, 0.4, 30), 20)[:, None]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [2.0]), (905, [None, 1.0])]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + odd
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.where(linked, label, len(unit)).min(axis=1)
    want = {i: (linked[i].sum() - 1, label[i]) for i in range(len(unit))} | {i: (0, i) for i in (900, 901, 902, 905)} | {903: (1, 903), 904: (1, 903)}
    got = vector_dedup.near_duplicate_vectors(table(spark, rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    rng = np.random.default_rng(8)
    common, near, alone = rng.normal(size=(3, 16))
    near = common + 0.05 * near
    vectors = [common] * 30_000 + [2 * common] * 10 + [near] * 5 + [alone]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    compared, links = [], vector_dedup._round_links
    monkeypatch.setattr(vector_dedup, "_round_links", lambda units, *rest: compared.append(units.where("not made").count()) or links(units, *rest))
    got = vector_dedup.near_duplicate_vectors(rows).groupBy("n_links", "component_id").count().collect()
    assert {tuple(r) for r in got} == {(30_014, 0, 30_015), (0, 30_015, 1)} and max(compared) <= 4


def test_isolated_pairs_are_met_in_a_crowd(spark):
    rng = np.random.default_rng(5)
    crowd = rng.normal(size=(4000, 32)) + 1.5
    crowd /= np.linalg.norm(crowd, axis=1, keepdims=True)
    aside = rng.normal(size=(300, 32))
    aside -= (aside * crowd[:300]).sum(axis=1, keepdims=True) * crowd[:300]
    partners = 0.955 * crowd[:300] + np.sqrt(1 - 0.955**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([crowd, partners]))]
    got = vector_dedup.near_duplicate_vectors(table(spark, rows, "vec_id long, embedding array<double>"), window=2)
    assert got.where("vec_id >= 4000 and n_links > 0").count() >= 294


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<script>x</script>", "<nav><p>menu</p></nav>"])
def test_pages_without_text(page):
    assert main_text.extract_main_text(page) in ("", "<", "<p")


def test_article_is_kept_without_its_surroundings():
    body = "".join(f"<p>Paragraph {k}, with some   text, and &amp; more of it to read, in&nbsp;full.</p>" for k in range(4))
    page = f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Head</header><nav><a href=/>Home</a></nav><div class='post'><h1>Title</h1>{body}<div class=comments><p>First, I say, nice, text!</p></div></div><aside><p>Ad</p></aside><footer>Foot</footer></body></html>"
    assert main_text.extract_main_text(page) == "Title " + " ".join(f"Paragraph {k}, with some text, and & more of it to read, in full." for k in range(4))


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_all_parts_of_an_article_are_kept(around):
    long = "".join(f"<p>Paragraph {k}, with some text, and more of it.</p>" for k in range(10))
    page = f"""<body><div><a href=/>Home</a> | <a href=/a>About</a></div><ul><li><a href=/b>News</a></li></ul>
    <{around}>Opening <a href=/x>words</a> first.<div>Introduction.</div><div><section>{long}</section><h4>Table</h4><table><tr><td>1</td></tr></table>
    <ul><li>Item</li></ul><section><p>Closing.</p></section></div></{around}></body>"""
    want = " ".join(f"Paragraph {k}, with some text, and more of it." for k in range(10))
    assert main_text.extract_main_text(page) == f"Opening words first. Introduction. {want} Table 1 Item Closing."


@pytest.mark.parametrize("article", ["article", "main", "div"])
@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "form id=page", "div class=header"])
def test_marked_elements_around_an_article_are_kept(wrapper, article):
    comments = "".join(f"<article><p>Comment {k}, longer than the article, and of no use.</p></article>" for k in range(20))
    page = f"""<body><{wrapper}><{article}><p>The text, in full.</p><p>Its end, after all.</p><form><p>Sign up</p></form></{article}>
    <div class=sidebar><p>Side</p></div><div class="comments-area">{comments}</div></{wrapper.split()[0]}><div class=promo><p>Stray</p></div></body>"""
    assert main_text.extract_main_text(page) == "The text, in full. Its end, after all."


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<div style='overflow: hidden !important'>Shown</div>", "Shown"),
        ("<p title='A hidden gem'>Kept</p>", "Kept"),
        ("<p data-x=don't>One</p><p>It's two</p>", "One It's two"),
        ("<h2 class='section-header'>Head</h2><h2 id=related>Related work</h2><p>x</p>", "Head Related work x"),
        ("<div class='share-price'>12.5</div><div class='share-buttons'>Tweet</div>", "12.5"),
        ("<details><summary>More</summary>Text</details>", "More Text"),
        ("a<p hidden>b</p><p style='display : none'>c</p><p HIDDEN=''>d</p><p class=cookie-notice>e</p>f", "a f"),
        ("one<nav>menu</nav>two <b>th</b>ree<!-- > -->4 < 5</nothing>", "one two three4 < 5"),
    ],
)
def test_ordinary_markup_loses_no_text(inside, text):
    body = "".join(f"<p>Paragraph {k}, with some text.</p>" for k in range(3))
    want = " ".join(f"Paragraph {k}, with some text." for k in range(3))
    assert main_text.extract_main_text(f"<body><article>{inside}{body}</article><p>Out</p></body>") == f"{text} {want}"


@pytest.mark.parametrize("piece", ['<p class="a>x', "<b>x", "<a <", "<a x='>", "<!x", "</x <b>", "<i><p>x", "<div>x", "x</b>", '<a b="', "<li><b>y", "<script ", "&amp"])
def test_broken_markup_takes_linear_time(piece):
    started = time.process_time()
    main_text.extract_main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 15


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.document_quality(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.93
    model = quality.learn_quality(docs, labels)
    assert quality.score_quality(table(spark, ODD), model).where("quality_score between 0 and 1").count() == len(ODD)


def test_different_words_give_different_vectors():
    river, other = quality.text_features([b"the river runs to the sea", b"zzz qqqqq xxxx kk vvv jjj"])
    assert (river[: quality.FEATURES] * other[: quality.FEATURES]).sum() == 0 and river[: quality.FEATURES].any()


def test_tokens_equal_the_tokenizer(spark):
    path = tokens.default_tokenizer()
    reference = Tokenizer.from_file(path)
    texts = [None, "", "  two  blanks ", "it's <|endoftext|> 12,5\n\n\t x", "naïve 😀 日本語　  ok\r\n", " ".join(WORDS) * 20, "a" * 3000, "\u0558a \U00010940's  \ua7ce\u0378 1"]
    rows = clashing(spark, list(enumerate(texts)))
    for r in tokens.encode_documents(rows, path).collect():
        want = reference.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["decoded"] == reference.decode(want, skip_special_tokens=False)


def test_only_the_final_frequent_words_are_collected(spark, monkeypatch):
    written, save = [], tokens.saved
    monkeypatch.setattr(tokens, "saved", lambda words, name: written.append(save(words, name)) or written[-1])
    docs = table(spark, [(i, " ".join(WORDS[: i + 1])) for i in range(30)]).repartition(8)
    lexicon = tokens.Lexicon(tokens.learn_lexicon(docs, tokens.default_tokenizer(), words=10))
    assert [{r["word"] for r in words.collect()} for words in written] == [set(WORDS[:10])]
    assert lexicon.get(WORDS[9].encode()) and lexicon.get(WORDS[10].encode()) is None


def test_lexicon_finds_its_words_only():
    words = {w.encode(): np.array([k, k + 1], "<u4").tobytes() for k, w in enumerate(WORDS)}
    lexicon = tokens.Lexicon(tokens.compile_lexicon(words))
    assert all(lexicon.get(w) == ids for w, ids in words.items())
    assert lexicon.get(b"") is None and lexicon.get(b"bo") is None and lexicon.get(b"zzz") is None


def test_overlaps_survive_substitutions(spark):
    item = prose(77, 40)
    changed = " ".join("changed" if k % 9 == 4 else w for k, w in enumerate(item.split()))
    rows = [(1, f"{prose(1, 80)} {item} {prose(2, 80)}"), (2, f"{prose(3, 50)}, {changed.upper()}"), (3, prose(4, 300)), (4, None), (5, ""), (None, item)]
    benchmark = table(spark, [(10, item), (11, "too short"), (12, None), (None, item)], "item_id long, text string")
    found = decontamination.find_overlaps(table(spark, rows), benchmark)
    assert {tuple(r) for r in found.collect()} == {(1, 10), (2, 10)}
    kept = decontamination.drop_contaminated(clashing(spark, rows), benchmark)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "4", "5", "None"]


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_dir):
    import corpus_pipeline

    schema = "doc_id long, text string, lang string, source string, n_chars long, quality_score string, base string, spans string"
    for rows in ([], [(i, t, None, None, None, "q", "b", "s") for i, t in ODD]):
        docs = table(spark, rows, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, f"{data_dir}/sf0.001")
            assert result.columns == docs.columns and result.count() <= len(rows)
            assert {tuple(r) for r in result.select("quality_score", "base", "spans").collect()} <= {("q", "b", "s")}
        assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/sf0.001").count() == len(rows)
