"""Document operators on small tables against brute force. All texts, credentials and pages are made up for the tests."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetcheck.llm import (credentials, decontamination, html_text, language, line_dedup, quality, simhash,
                            vector_search)
from fleetcheck.llm.word_ids import tokenizer_file

DOCS = "doc_id long, text string, lang string, n_chars long, score double, hits string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 60) for _ in range(12)]
    near = texts[0].split()
    near[30] = "changed"
    texts += [texts[0], " ".join(near), texts[1].upper(), None, "", " ", "one", texts[2] + "\n" + texts[3]]
    rows = [(i, t, None, None, None, "x") for i, t in enumerate(texts)] + [(None, texts[4], None, None, None, "x")]
    return spark.createDataFrame(rows + rows[-2:], DOCS)


def test_simhash_groups_equal_brute_force(docs):
    def fingerprint(text):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    root = {p: p for _, p in rows}
    for _ in rows:
        for a, b in combinations(root, 2):
            if (a ^ b).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    first = {}
    for i, p in rows:
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    found = sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == sorted((str(i), p, first[root[p]]) for i, p in rows)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_passages_are_found_whole_and_short(spark, docs):
    text = docs.where("doc_id = 5").first().text.split()
    items = [(1, "New. " + " ".join(text[10:22]).title()), (2, "one"), (None, None), (3, " ".join(text[:9]) + " other words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark, block_bytes=20).collect()}
    assert (found[5].n_words, found[5].n_hit, found[5].n_items) == (60, 12, 1)
    assert (found[18].n_hit, found[18].contaminated) == (1, True)
    assert not any(r.n_hit for i, r in found.items() if i not in (5, 18))
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2


def test_repeated_lines_keep_their_first_place(spark):
    rng = random.Random(5)
    line, other = sentence(rng, 40), sentence(rng, 40)
    near = line.replace(line.split()[20], "changed", 1)
    rows = [(2, f"{other}\n{near}\nshort line", "a"), (1, f"{line}\nshort line", "b"), (3, line, "c"), (4, None, "d"), (5, "", "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, line string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert found == {1: f"{line}\nshort line", 2: other, 3: "", 4: None, 5: ""}


def kept_lines(spark, lines):
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    return {r.doc_id for r in line_dedup.without_repeated_lines(table).collect() if r.text}


def test_near_lines_are_found_as_by_all_pairs(spark):
    rng = random.Random(13)
    passages, lines = [sentence(rng, 20) for _ in range(5)], []
    for _ in range(60):
        line = f"{rng.choice(passages)} {sentence(rng, rng.randint(3, 25))}"
        for _ in range(rng.randint(1, 5)):
            lines.append(line)
            words = line.split()
            words[rng.randrange(len(words))] = "edit"
            line = " ".join(words)
    lines += [lines[3], lines[3].upper(), "", " ", "a", "a"]
    sets = [{line.lower().strip()[i:i + 12] for i in range(len(line.strip()) - 11)} for line in lines]
    pairs = {(a, b) for a, b in combinations(range(len(lines)), 2) if lines[a].strip() and (
        lines[a].lower() == lines[b].lower() or sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))}
    root = list(range(len(lines)))
    for a, b in pairs:
        root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    expected = {i for i, r in enumerate(root) if i == r and lines[i].strip()}
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r.doc_id for r in line_dedup.without_repeated_lines(table).collect() if r.text.strip()}
    # No line goes without a similar one, and nearly all repeated lines go.
    assert expected <= kept
    assert len(kept - expected) <= 0.02 * (len(lines) - len(expected))


def test_lines_that_differ_inside_long_words_stay(spark):
    link = "See the full yearly report here: https://www.example.com/"
    assert kept_lines(spark, [link + "storms-on-the-north-coast", link + "bread-prices-in-spring"]) == {0, 1}


def test_repeated_lines_without_spaces_go(spark):
    # A paragraph made up for the test.
    line = "".join(chr(0x4E00 + random.Random(7).randrange(5000) + i) for i in range(200))
    assert kept_lines(spark, [line, line, line[:150] + "\u4e00" + line[151:], line[::-1], "short line", "short linE", "short lines"]) == {0, 3, 4, 6}


def test_near_copies_in_crowded_buckets_go(spark):
    rng = random.Random(11)
    lines = [f"{passage} {sentence(rng, 12)}" for passage in [sentence(rng, 28) for _ in range(6)] for _ in range(40)]
    assert kept_lines(spark, lines + [line[:-1] + "x" for line in lines]) == set(range(240))


def test_all_links_in_crowded_buckets_are_found(spark):
    rng = random.Random(3)

    def letters(n):
        return "".join(rng.choices("abcdefghij", k=n))

    # All lines share 300 of their 340 shingles, which is too few for a link; those of a pair share three more.
    passage = letters(311)
    lines = [passage + head + letters(37) for head in (chr(0x4E00 + i) + "xy" for i in range(60)) for _ in range(2)]
    assert kept_lines(spark, lines) == set(range(0, 120, 2))


def test_unlike_lines_of_the_same_passages_are_not_compared(spark):
    rng = random.Random(5)
    passages = [sentence(rng, 8) for _ in range(12)]
    lines = [" ".join(rng.sample(passages, 5)) for _ in range(150)]
    texts = spark.createDataFrame(list(enumerate([*lines, lines[0] + "x"])), "line_key long, line string")
    rarest = line_dedup._rarest_shingles(texts, 12, 0.8)
    met = line_dedup._between_groups(rarest, spark.createDataFrame([], "a long, b long"), 0.8).distinct()
    found = {tuple(pair) for pair in met.collect()}
    assert (0, 150) in found
    # Lines with the same passages in another order are alike; those with four of five are not.
    unlike = [(a, b) for a, b in found if b < 150 and len({p for p in passages if p in lines[a] and p in lines[b]}) < 4]
    assert not unlike


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.1, 8)]) for i in range(300)]
    rows[41] = (41, rows[40][1])
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, vector_search.nearest_vectors(table, k=5, block_queries=4).collect())) == expected


def test_secrets_by_pattern_and_by_guess_cost():
    ranks = credentials.word_ranks(tokenizer_file())
    text = "é API_KEY = 'abcd1234' AKIAABCDEFGHIJKL " + "0f" * 16 + " token=short login: x8Kq!2vPz7Lm password is incorrect"
    found = [(kind, text[a:b]) for kind, a, b in credentials.secret_spans(text, ranks, 45.0)]
    assert found == [("assign", "API_KEY = 'abcd1234"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0f" * 16), ("strong", "x8Kq!2vPz7Lm")]
    assert credentials.guess_bits("qwertyuiop", ranks) < credentials.guess_bits("qjzwyxuvkp", ranks)


def test_secrets_behind_longer_names_and_past_known_parts():
    ranks = credentials.word_ranks(tokenizer_file())

    def found(text):
        return [(kind, text[a:b]) for kind, a, b in credentials.secret_spans(text, ranks, 45.0)]

    # Credentials made up for the test.
    for name in ("DB_PASSWORD=", "mysql_pwd: ", "dbPass = ", "user_login="):
        assert found(f"{name}x8Kq!2vPz7Lm") == [("strong", "x8Kq!2vPz7Lm")]
    assert found("password=correctHorse9!Zx#kQ2") == [
        ("assign", "password=correctHorse9"), ("strong", "correctHorse9!Zx#kQ2")]
    assert found("(/a?token=x8Kq2vPz7Lm&page=2)") == [("assign", "token=x8Kq2vPz7Lm")]
    assert found("compass: x8Kq!2vPz7Lm") == []
    assert found('db_password="k9#Lp,2vXq!8Rt" then') == [("strong", "k9#Lp,2vXq!8Rt")]


def test_main_text_of_pages(spark):
    page = ("<html><title>T</title><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One <b>two<br>three<p>Four</p>"
            "<div class='comments'>I agree with every word</div></article><footer>End</footer>")
    table = spark.createDataFrame([(1, "u", page), (None, None, None), (2, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(table).collect()}
    assert found == {1: ("A & B\nOne two three\nFour", 24), None: ("", 0), 2: ("", 0)}


def test_topics_and_states_of_posts_are_no_frames():
    tree = html_text.trained_tree()
    text = "The council will plant forty lime trees along the river before the end of the winter."
    for name in ("article class='post tag-cookies'", "article class='post comments-open'", "div class='post category-social'"):
        assert html_text.main_text(f"<body><nav>Home</nav><{name}><p>{text}</p><p>{text}</p></{name.split()[0]}></body>", tree) == f"{text}\n{text}"
    page = (f"<article><p>{text}</p><p class='advert'>Buy our new lime trees now, at half the price until Sunday</p><p>{text}</p></article>"
            "<ul><li class='comment'><p>I would rather have had some more oaks than limes</p><li class=comment>So would I, and many more of them</ul>")
    assert html_text.main_text(page, tree) == f"{text}\n{text}"


def test_page_wide_frame_words_and_forms_keep_the_text():
    tree = html_text.trained_tree()
    text = ("The council will plant forty lime trees along the river before the end of the winter.",
            "Residents can choose the places for ten more at the town hall until the first of March.")
    divs = f"<nav><a href=/>Home</a></nav><div>{text[0]}</div><div>{text[1]}</div><footer>Imprint</footer>"
    article = f"<nav><a href=/>Home</a></nav><article><p>{text[0]}</p><p>{text[1]}</p></article><footer>Imprint</footer>"
    comments = "<div class=comments><article><p>I would rather have had some more oaks than limes</p></article></div>"
    for inner in (divs, article, article + comments):
        for page in (f"<body class='has-sidebar'>{inner}</body>", f"<body class='sidebar'>{inner}</body>",
                     f"<body><form action=/a.aspx>{inner}</form></body>", f"<body><div class='no-sidebar'>{inner}</div></body>"):
            assert html_text.main_text(page, tree) == "\n".join(text)


def test_languages_and_quality_on_held_out_rows(spark):
    rng = random.Random(9)
    words = {"en": "the and of that with house water stone".split(), "de": "der und das nicht haus wasser stein auch".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)) + ("" if i % 3 else " | $$ 123 ##" * 9), lang, None, None, "x")
            for i in range(200) for lang in [("en", "de")[i % 2]]] + [(None, None, "en", None, None, "x"), (999, "123 !", None, None, None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in language.predict_languages(docs, language.vocabulary_pieces()).collect()}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] for i in range(200))
    assert found[None].lang_pred == found[999].lang_pred == "und"
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    good = quality.good_documents(docs, labels)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} >= {i for i in range(200) if i % 3}
    assert not {r.doc_id for r in good.collect()} & set(range(0, 200, 3))


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    assert simhash.one_of_each_group(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert quality.good_documents(none, labels).count() == 0
    assert language.predict_languages(none, ["a"]).count() == 0
    assert credentials.find_secrets(none, tokenizer_file()).count() == 0
    assert vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert decontamination.contamination(docs, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0


def test_very_long_values_are_weighed_in_linear_time():
    from fleetcheck.llm.credentials import guess_bits
    # Values made up for the test; comparing all spans of these would take hours.
    assert guess_bits("ab" * 100_000, {}) < 45
    assert guess_bits("a" * 200_000, {}) < 45
