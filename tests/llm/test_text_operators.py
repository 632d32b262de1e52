"""Page text, shared lines, surrogates, near duplicates and quality, on small texts made up here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality_cnn, site_lines, site_templates, surrogates, weighted_minhash

DOCS = "doc_id long, text string, source string, line string, found string, row int"


def sentence(seed, words=30):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(words))


def docs(spark, rows):
    """Documents with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(*row, "a", "b", 1) for row in rows], DOCS)


def test_site_template_is_removed_and_article_kept(spark):
    page = ("<html><head><title>t</title></head><body><nav>Home</nav><div><b>Fresh</b> every day</div>"
            "<article><h1>Title {0}</h1><p>Text&nbsp;&amp; more\n of <i>pa</i>ge {0}.</p></article>"
            "<div class='comments'>First!</div><script>x</script></body></html>")
    body = "<div><b>Fresh</b> every day</div><div>Only here {0}</div>"
    rows = [(i, f"http://a.example/{i}", page.format(i), "clash") for i in range(12)]
    rows += [(100 + i, f"https://A.example:80/x{i}", body.format(i), None) for i in range(3)]
    rows += [(200, None, None, None), (201, "http://a.example/", "", None), (None, "nonsense", "<p>open<p>ends", None),
             (0, "http://a.example/0", page.format(0), "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template string")
    got = [(r.page_id, r.text) for r in site_templates.extract(pages).collect()]
    assert len(got) == len(rows)
    texts = dict(got)
    assert all(texts[i] == f"Title {i} Text & more of page {i}." for i in range(12))
    assert all(texts[100 + i] == f"Only here {i}" for i in range(3))
    assert texts[200] == texts[201] == "" and texts[None] == "open ends"
    assert site_templates.extract(pages.limit(0)).count() == 0


ENTRY = "<h1>Title</h1><p>The running text of this page.</p><p>More of it follows here.</p>"
REMARKS = "<li>" + "A reader has more to say than the page itself. " * 9 + "</li>"


@pytest.mark.parametrize("layout", [
    "<div class='layout has-sidebar'>{}</div>", "<div class='no-sidebar'>{}</div>", "<div class='widget'>{}</div>",
    "<form id='aspnetForm'><input name=q>{}</form>", "<header>Our site</header><div>{}</div>",
    "<div class='site-header'>Our site</div>{}", "<main><div class='promo-page'>{}</div></main>",
    "<ul class='commentList'>" + REMARKS + "</ul>{}", "{}<form><p>Leave your address here</p></form>",
    "<div class='comments-open'>{}<div id=comments>" + REMARKS + "</div></div>"])
@pytest.mark.parametrize("entry", [ENTRY, f"<article>{ENTRY}</article>"])
def test_the_article_is_found_in_any_wrapper(layout, entry):
    text = site_templates.main_text(site_templates.parse(f"<body><nav>Home</nav>{layout.format(entry)}</body>"), set())
    assert text == "Title The running text of this page. More of it follows here."


def test_an_open_menu_or_a_long_teaser_does_not_hide_the_article():
    article, teaser = f"<article>{ENTRY}</article>", "<aside><article><p>" + "Read on. " * 99 + "</p></article></aside>"
    for page in (f"<nav><a href=x>Home</a><div>{article}</div>", article + teaser, f"<main>{article}{teaser}</main>"):
        text = site_templates.main_text(site_templates.parse(page), set())
        assert text == "Title The running text of this page. More of it follows here."


def test_passages_on_few_pages_of_a_large_host_stay(spark):
    quote, steps = "<p>To be or not to be.</p>", "<ul><li>Stir</li><li>Bake</li></ul>"
    plain = "<body><div>Menu</div><p>Page {0}.</p>{1}<p>All rights reserved.</p></body>"
    article = "<body><div>Menu</div><article><p>Page {0}.</p>{1}</article></body>"
    rows = [(i, f"http://a.example/{i}", (article if i % 2 else plain).format(i, (steps if i % 2 else quote) if i < 30 else ""))
            for i in range(200)]
    rows += [(i, f"http://b.example/{i}", plain.format(i, quote if i < 215 else "")) for i in range(200, 300)]
    texts = {r.page_id: r.text for r in site_templates.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1] == "Page 1. Stir Bake" and texts[0].startswith("Page 0. To be or not to be.")
    assert texts[200] == "Page 200. To be or not to be." and texts[299] == "Page 299."


@pytest.mark.parametrize("common", [1, 3, 10_000])
def test_rarer_shared_lines_go_too(spark, monkeypatch, common):
    monkeypatch.setattr(site_lines, "COMMON", common)
    shared = [sentence(-i, 6) for i in range(1, 6)]
    rows = [(i, "\n".join([sentence(i), *shared[:1 + i % 5], sentence(i + 500)]), f"site{i % 12}") for i in range(120)]
    rows += [(200, None, "site1"), (201, "", "site1"), (None, shared[4], None), (0, rows[0][1], "site0")]
    out = site_lines.remove_shared_lines(docs(spark, rows))
    want = [(i, t and "\n".join(x for x in t.split("\n") if x not in shared)) for i, t, _ in rows]
    assert sorted([(r.doc_id, r.text) for r in out.collect()], key=repr) == sorted(want, key=repr)


def test_lines_of_many_sites_go_and_others_stay(spark):
    shared, rare = "All rights reserved by nobody", "Seen on few sites"
    copied = "\n".join(sentence(-i, 8) for i in range(4))
    rows = [(i, f"{sentence(i)}\n  {shared}\n{sentence(i + 500)}", f"site{i % 12}") for i in range(36)]
    rows += [(100 + i, f"{sentence(900 + i)}\n{rare}", f"site{i % 3}") for i in range(36)]
    rows += [(200 + i, copied, f"site{i}") for i in range(12)]
    rows += [(300, None, "site1"), (301, "", None), (302, shared, None), (None, "text", "site1"), (0, rows[0][1], "site0")]
    table = docs(spark, rows)
    out = site_lines.remove_shared_lines(table)
    assert out.columns == table.columns
    got = [(r.doc_id, r.text) for r in out.collect()]
    want = [(i, t and "\n".join(x for x in t.split("\n") if x.strip() != shared)) for i, t, _ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert site_lines.remove_shared_lines(table.limit(0)).count() == 0


def test_shared_lines_at_the_edges_and_in_blocks_go_despite_many_copies(spark):
    first, last, block = "Skip to content", "All rights reserved", ["Licensed to all", "Without any warranty", "Of any kind"]
    rows = [(i, "\n".join([first, sentence(i), sentence(i + 500), *block, sentence(i + 900), last]), f"site{i % 12}")
            for i in range(24)]
    copied = [sentence(-i, 20) for i in range(1, 9)]
    for i in range(200):  # near copies: one word differs, each in its own line
        lines = list(copied)
        lines[i % 8] = near_copy(lines[i % 8], 1, i)
        rows.append((100 + i, "\n".join([*lines, last]), f"site{i % 12}"))
    got = {r.doc_id: r.text for r in site_lines.remove_shared_lines(docs(spark, rows)).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if x not in (first, last, *block)) for i, t, _ in rows}


@pytest.mark.parametrize("lines", [4, 12])
def test_pages_with_more_boilerplate_than_text_lose_it(spark, lines):
    shared = [sentence(-i, 12) for i in range(1, lines + 1)]
    rows = [(i, "\n".join([sentence(i, 20), *shared]), f"site{i % 12}") for i in range(48)]
    got = {r.doc_id: r.text for r in site_lines.remove_shared_lines(docs(spark, rows)).collect()}
    assert got == {i: sentence(i, 20) for i in range(48)}


def test_site_counts_equal_a_plain_count(spark):
    rows = [(i * 100 + j, f"{sentence(i * 100 + j)}\nline {i}\n{sentence(-i * 100 - j)}", f"site{j}")
            for i in range(5, 16) for j in range(i)]
    found = site_lines.shared_lines(docs(spark, rows), min_sites=10).collect()
    assert sorted(r.sites for r in found) == list(range(10, 16))


def test_surrogates_keep_type_identity_and_distinctness(spark):
    # All people, numbers and addresses are invented for the test.
    text = "Write to Ann.Lee@mail.example or +49 30 1234567, ask Frau Weber. Mr Weber has 10.1.2.3."
    rows = [(1, text, "a"), (2, "ann.lee@mail.example again; Frau Weber", "b"), (3, None, None), (4, "", "x"),
            (5, "nothing private here", "x"), (1, text, "a"), (None, "госпожа Иванова", "c")]
    rows += [(10 + i, f"call 555-010-{i:04d} now", "d") for i in range(300)]
    table = docs(spark, rows)
    out = surrogates.replace_entities(table, "secret")
    assert out.columns == table.columns and out.count() == len(rows)
    got = {r.doc_id: r.text for r in out.collect()}
    for original in ("Ann", "1234567", "Weber", "10.1.2.3"):
        assert original not in got[1]
    mail, woman = re.search(r"\S+@\S+", got[1])[0], re.search(r"Frau (\w+)", got[1])[1]
    assert got[2].startswith(mail.lower()) and got[2].endswith(f"Frau {woman}")
    assert re.search(rf"\+4\d \d\d \d{{7}}, ask Frau {woman}\. Mr {woman} has (\d+\.){{4}}$", got[1])
    assert re.fullmatch(r"госпожа [А-Я][а-я]+", got[None]) and "Иванова" not in got[None]
    assert (got[3], got[4], got[5]) == (None, "", "nothing private here")
    numbers = {got[10 + i] for i in range(300)}
    assert len(numbers) == 300 and all(re.fullmatch(r"call \d{3}-\d{3}-\d{4} now", x) for x in numbers)
    assert surrogates.replace_entities(table.limit(0), "secret").count() == 0


def test_names_are_replaced_wherever_a_document_mentions_them(spark):
    # All people are invented for the test.
    rows = [(1, "Mr John Smith came. Later Smith's wife saw John; SMITH left the Smith-led group. Blacksmith stays.", "a"),
            (2, "Mr Smith and Mr Peter Smith", "b"), (3, "Smith without an address", "c")]
    got = {r.doc_id: r.text for r in surrogates.replace_entities(docs(spark, rows), "secret").collect()}
    given, surname = re.match(r"Mr (\S+) (\w+) came", got[1]).groups()
    assert got[1] == (f"Mr {given} {surname} came. Later {surname}'s wife saw {given}; {surname.upper()} left "
                      f"the {surname}-led group. Blacksmith stays.") and "Smith" not in got[1] and given != "John"
    other = re.fullmatch(rf"Mr {surname} and Mr (\S+) {surname}", got[2])[1]
    assert other not in (given, "Peter") and got[3] == rows[2][1]


def test_clashing_surrogates_are_drawn_anew(spark):
    people = spark.createDataFrame([(f"Mr {name}", name) for name in (f"N{i}" for i in range(3000))],
                                   "entity string, identity string")
    drawn = {r.identity for r in surrogates.redraws(people, "k").collect()}
    assert drawn
    again = surrogates.redraws(people, "k").join(people, "identity", "right").fillna(0, ["draw"])
    assert again.select(surrogates.surrogate(F.col("entity"), "k", F.col("draw"))).distinct().count() == 3000


def near_copy(text, changes, seed):
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"changed{draw.randrange(10 ** 6)}"
    return " ".join(words)


def test_near_copies_form_groups_as_in_brute_force(spark):
    rows = []
    for i in range(30):
        base = sentence(i, 300)
        rows += [(i * 10, base, "a"), (i * 10 + 1, near_copy(base, 3, i), "a"), (i * 10 + 2, near_copy(base, 60, i), "b")]
    rows += [(1000 + i, near_copy(sentence(1, 300), 2, i), "hot") for i in range(40)]
    rows += [(2000, None, None), (2001, "", "a"), (2002, "  ", "a"), (2003, "two words", "a"), (2004, "two words", "b"),
             (None, sentence(1, 300), "a"), (0, rows[0][1], "a")]
    table = docs(spark, rows)
    got = [(r.doc_id, r.group_id) for r in weighted_minhash.near_duplicates(table).collect()]
    assert len(got) == len(rows)

    texts = {i: t for i, t, _ in rows if i is not None and t and t.strip()}
    shingles = {i: weighted_minhash.Shingler()(t) for i, t in texts.items()}
    shingled = weighted_minhash._shingles(table.where("trim(text) != '' and doc_id is not null").selectExpr(
        "doc_id as id", "text", "text as key"))
    idf = weighted_minhash.inverse_frequencies(shingled)
    group = {i: i for i, _, _ in rows}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and weighted_minhash.similarity(shingles[a], shingles[b], idf) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert dict(got) == group

    kept = weighted_minhash.keep_one(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in group.items() if i == g}
    assert weighted_minhash.near_duplicates(table.limit(0)).count() == 0


def test_copies_of_one_original_are_found_in_a_large_group(spark):
    """A third of all texts are edited copies, so what they share weighs little."""
    original = sentence(7, 300)
    rows = [(0, original, "a")] + [(i, near_copy(original, 6, i), "a") for i in range(1, 200)]
    rows += [(1000 + i, sentence(1000 + i, 300), "b") for i in range(400)]
    shingles = {i: set(weighted_minhash.Shingler()(t).tolist()) for i, t, _ in rows}
    copies = {i for i, s in shingles.items() if len(s & shingles[0]) >= 0.8 * len(s | shingles[0])}
    assert len(copies) > 150
    groups = {r.doc_id: r.group_id for r in weighted_minhash.near_duplicates(docs(spark, rows)).collect()}
    assert sum(groups[i] == 0 for i in copies) >= 0.99 * len(copies)
    assert all(groups[i] == i for i in groups if i >= 1000)


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    copied, other = sentence(1, 100), sentence(2, 100)
    rows = [(5, copied, "a"), (5, copied, "a"), (7, copied, "a"), (7, other, "a")]
    kept = weighted_minhash.keep_one(docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(5, copied), (7, other)]


def test_a_chain_of_copies_is_one_group_across_blocks(spark, monkeypatch):
    """Each text is a near copy of the next only, so most links lie between non-leaders."""
    monkeypatch.setattr(weighted_minhash, "BAND_BLOCK", 3)
    text, rows = sentence(5, 300), []
    for i in range(24):
        rows.append((i, text, "a"))
        text = near_copy(text, 3, i)
    rows.append((100, sentence(6, 300), "a"))
    got = {r.doc_id: r.group_id for r in weighted_minhash.near_duplicates(docs(spark, rows)).collect()}
    assert got == {i: 0 for i in range(24)} | {100: 100}


def test_draws_agree_as_often_as_texts_are_similar():
    idf = np.ones(1 << weighted_minhash.BUCKET_BITS)
    agree, similar = [], []
    for i in range(60):
        a, b = (weighted_minhash.Shingler()(t) for t in (sentence(i, 400), near_copy(sentence(i, 400), 12, i)))
        agree.append(np.mean(weighted_minhash.draw(*weighted_minhash.weights(a, idf))
                             == weighted_minhash.draw(*weighted_minhash.weights(b, idf))))
        similar.append(weighted_minhash.similarity(a, b, idf))
    assert np.mean(agree) == pytest.approx(np.mean(similar), abs=0.04)


def test_quality_network_learns_and_scores_whole_texts(spark):
    bad = lambda i: " ".join(random.Random(i).choice(["$$$", "##", "BUY", "@@"]) for _ in range(40))
    rows = [(i, sentence(i) if i % 2 else bad(i), "a") for i in range(400)]
    table = docs(spark, rows + [(900, None, None), (901, "", None), (None, "text", "a"), (1, rows[1][1], "a")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(901, None), (None, 1), (5000, 1)],
                                   "doc_id long, quality int")
    net = quality_cnn.train(table, labels)
    scored = quality_cnn.score(table, net)
    unseen = scored.where(quality_cnn.held_out(scored.doc_id) & (scored.doc_id < 400)).collect()
    assert len(unseen) > 80 and np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 404
    assert quality_cnn.score(table.limit(0), net).count() == 0
    kept = quality_cnn.keep_good(table, labels)
    assert kept.columns == table.columns
    assert 0 <= quality_cnn.scores(quality_cnn.fit([], []), ["x"])[0] <= 1


def test_chunks_cover_every_byte():
    for size in (0, 1, 447, 448, 511, 512, 513, 960, 961, 5000):
        rows = quality_cnn.chunks("x" * size)
        covered = {i * quality_cnn.STEP + j for i, row in enumerate(rows) for j in np.flatnonzero(row != quality_cnn.PAD)}
        assert covered == set(range(size))
