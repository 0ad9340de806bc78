"""Text operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from tidecast.llm import components, decontamination, lines, perplexity, pii, repeats, shards, simhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(n, seed, words=400):
    """Made-up prose of n words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "de", "fi", "ko", "lu", "én"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


# Personal data. All addresses and numbers here are made up for the test.
PERSONAL = [
    "a@b.c%d@e.f x@y.z.", "1.2.3.4.5.6.7.8 256.1.1.1 007.1.2.3", "4111 1111 1111 1111 4111-1111-1111-1111",
    "4111111111111111 é 4111111111111112  1", "+1 (988) 555-2485 +12345678 +1+2 3456789", "@a.b a@b a@-.c",
    "x" * 20000 + "@" + "y." * 3000 + "z", "+1" + " " * 5000, "1 " * 5000, "a@b.cc, " * 300, "", None, "é😀 a@b.cd",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def test_personal_data_matches_plain_patterns(documents):
    found = pii.find_personal_data(documents(PERSONAL)).collect()
    assert len(found) == len(PERSONAL)
    for row in found:
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, row["text"] or "") if passes(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] in PLAIN] == want
        assert all(row["text"][s["start"]:s["end"]] == s["value"] for s in row["spans"])


def test_checksums_and_context_decide_on_added_kinds(documents):
    # A published sample account number, and the same with one digit changed; the personal number is invented.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "part 123-45-6789"]
    found = [[s["kind"] for s in r["spans"]] for r in pii.find_personal_data(documents(texts)).orderBy("doc_id").collect()]
    assert found == [["iban"], [], ["national_id"], []]


def test_spans_column_is_replaced_and_empty_table_works(spark, documents):
    docs = documents(["a@b.cd"]).withColumnRenamed("lang", "spans")
    assert pii.find_personal_data(docs).columns == ["doc_id", "text", "source", "n_chars", "spans"]
    assert pii.find_personal_data(documents([])).count() == 0


# Near duplicates.
def fingerprint(text):
    words = SPACED.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(documents):
    texts = ["", None, " \n", "One two", "one  TWO", "É é É é"]
    for seed in range(6):
        words = prose(300, seed).split()
        for change in range(8):
            texts.append(" ".join([*words[:change * 9], "new", *words[change * 9 + change % 2:]]))
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, p in enumerate(prints):
            for b, q in enumerate(prints):
                if (p ^ q).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["id"]: r for r in simhash.near_duplicate_groups(documents(texts)).collect()}
    assert [found[i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    assert [found[i]["group"] for i in range(len(texts))] == group
    assert 7 < len(set(group)) < len(texts) - 10
    kept = simhash.keep_one_per_group(documents(texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(group))


def test_one_row_stays_of_repeated_and_unnamed_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "e f g h i"), (None, "e f g h i"), (None, "k l m n o p")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "e f g h i"), (0, "k l m n o p"), (1, "a b c d")]
    assert simhash.keep_one_per_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_fingerprints_finds_exactly_the_close_pairs(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(20)]
    prints = sorted({b ^ sum(1 << draw.randrange(64) for _ in range(k)) & (2 ** 64 - 1) for b in base for k in (0, 1, 1, 2, 2, 3)})
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    for bits in (1, 2):
        links = simhash.near_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long"), bits)
        got = {frozenset(r) for r in links.collect()}
        assert got == {frozenset((signed[p], signed[q])) for p in prints for q in prints if 0 < (p ^ q).bit_count() <= bits}


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(5).shuffle(order)
    links = [*zip(order, order[1:]), (100, 101), (101, 100), (7, 7), (None, 3)]
    found = {tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}


# Boilerplate lines.
def test_lines_of_many_pages_go(documents):
    pages = [(f"menu\npage {i} says this and that\n  menu", "en", "x") for i in range(10)]
    others = [("menu\nonly here", "en", None), (None, "en", "x"), ("menu", "en", "x"), ("", "en", "x")]
    found = lines.drop_boilerplate(documents(pages + others), max_ratio=0.5, min_pages=5).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [*(f"page {i} says this and that" for i in range(10)), "menu\nonly here", None, "", ""]
    assert [r["n_dropped_lines"] for r in found] == [2] * 10 + [0, 0, 1, 0]
    kept = lines.drop_boilerplate(documents(pages + others), max_ratio=0.5, min_pages=5, max_loss=0.5).orderBy("doc_id").collect()
    assert kept[12]["text"] == "menu"


def test_an_empty_rest_counts_as_a_line(documents):
    pages = [(f"menu\n{i}", "en", "x") for i in range(9)] + [("menu\n", "en", "x"), ("menu", "en", "x")]
    found = lines.drop_boilerplate(documents(pages), max_ratio=0.5).orderBy("doc_id").collect()
    assert [r["n_dropped_lines"] for r in found] == [1] * 11 and [r["text"] for r in found[9:]] == ["", ""]


def test_items_without_an_id_cover_words_and_are_not_listed(spark, documents):
    items = spark.createDataFrame([(None, "a b c"), ("q", "c d")], "item_id string, text string")
    row = decontamination.find_contamination(documents(["a b c d x"]), items).head()["contamination"]
    assert (row["n_words"], row["n_hit"], row["items"]) == (5, 4, ["q"])


def test_copies_of_a_page_are_not_boilerplate(documents):
    pages = documents(["the same\ntwo lines"] * 20 + [f"page {i}" for i in range(5)])
    found = lines.drop_boilerplate(pages, max_ratio=0.1, min_pages=2).collect()
    assert sum(r["n_dropped_lines"] for r in found) == 0
    assert lines.drop_boilerplate(documents([])).count() == 0


def test_menus_go_from_short_pages_and_near_copies_keep_their_content(spark, documents):
    menu = prose(40, 1)
    short = [f"{menu}\n{prose(15, 100 + i)}" for i in range(60)]
    page = [prose(60, 1000 + i) for i in range(6)]
    near = ["\n".join([*page[:i % 6], f"{page[i % 6]} new{i}", *page[i % 6 + 1:]]) for i in range(30)]
    others = [prose(50, 2000 + i) for i in range(60)]
    docs = documents(short + near + others)
    found = [r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()]
    assert found == [text.split("\n")[1] for text in short] + near + others


# Shards.
def test_shards_are_even_and_keep_equal_texts_together(documents):
    texts = [prose(20 + i % 50, i) for i in range(3000)] + [prose(30, 1)] * 40 + ["", None]
    rows = shards.pack_shards(documents(texts), 16).collect()
    assert len(rows) == len(texts)
    sizes, slots, shard_of = Counter(), defaultdict(list), {}
    for r in rows:
        data = (texts[r["id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert shard_of.setdefault(data, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(16))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_best_fit_takes_the_tightest_shard():
    placed, n = shards.best_fit_decreasing({0: 6, 1: 5, 2: 4, 3: 3, 4: 2}, 10)
    assert n == 2 and placed[0] == placed[2] and placed[1] == placed[3] == placed[4]
    one_large = shards.balanced_packing({0: 1000, 1: 10, 2: 10, 3: 10}, 4)
    assert sorted(one_large.values()) == [0, 1, 2, 3]


def test_shards_of_an_empty_table(documents):
    assert shards.pack_shards(documents([]), 4).count() == 0


# Quality.
def measures(text):
    words = SPACED.findall(text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    full = [line for line in text.split("\n") if SPACED.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated)


def test_measures_match_plain_counts():
    texts = ["", "a", "a b c d e", "a b c d e f a b c d e", "x " * 50, "é\n\né\n \n \n#$ <b>", prose(50, 1) + " " + prose(20, 1), "a\x85b\xa0c\x1cd"]
    for text in texts:
        got = perplexity.text_measures(text)
        assert tuple(got[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures(text)


def test_perplexity_keeps_prose_and_rejects_the_rest(documents):
    good = [prose(80, i) for i in range(200)]
    # Made-up junk: one letter again and again, with words of different lengths that defeat the repetition rule.
    odd = [" ".join("a" * (i % 23 + 60 + i % 7) for i in range(19)), "too short", "", None]
    rows = perplexity.rate_quality(documents([*good, *odd, (good[0], None, "a")])).orderBy("doc_id").collect()
    assert all(r["quality"]["kept"] for r in rows[:200])
    assert not any(r["quality"]["kept"] for r in rows[200:204])
    assert rows[204]["quality"]["kept"]
    assert perplexity.rate_quality(documents([])).count() == 0


WORDS = """the a old new river mill garden market winter summer baker farmer teacher letter window road bridge house train paper
sold bought found carried opened painted near behind under after before with without and while quiet small large green morning
evening village harbour captain doctor sister brother bread water stone silver""".split()


def english(n, seed):
    """Made-up text of n English words."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_clean_text_with_many_copies_is_kept(documents):
    copied = english(30, 999)
    rows = perplexity.rate_quality(documents([english(30, i) for i in range(100)] + [copied] * 50)).collect()
    assert all(r["quality"]["kept"] for r in rows)


def sentences(n, seed):
    """Made-up sentences with a fixed order of kinds of words."""
    draw = random.Random(seed)
    kinds = [["The", "One", "Every"], WORDS[2:17], ["sold", "bought", "found", "carried", "opened", "painted"], ["a", "the", "this"], WORDS[2:17],
             ["near", "behind", "under", "after", "before"], ["our", "that", "his"], WORDS[40:50]]
    return " ".join(" ".join(draw.choice(kind) for kind in kinds) + "." for _ in range(n))


def test_words_in_scrambled_order_are_rejected(documents):
    texts = [sentences(20, i) for i in range(1000)]
    scrambled = [" ".join(random.Random(i).sample(words := sentences(20, 5000 + i).split(), len(words))) for i in range(20)]
    rows = perplexity.rate_quality(documents(texts + scrambled)).orderBy("doc_id").collect()
    kept = [r["quality"]["kept"] for r in rows]
    assert sum(kept[:1000]) >= 990 and sum(kept[1000:]) <= 1


def test_text_of_another_kind_is_above_the_band(documents):
    symbols = " ".join("".join(random.Random(i).sample("QXZWVKJY#7@9$3&5", 5)) for i in range(60))
    rows = perplexity.rate_quality(documents([prose(80, i) for i in range(50)] + [symbols])).orderBy("doc_id").collect()
    scores = [r["quality"]["cross_entropy"] for r in rows]
    assert scores[50] > 2.0 * max(scores[:50]) and not rows[50]["quality"]["kept"]


def test_large_models_stay_where_they_are(documents):
    """Joined to the texts' n-grams, a model gives the same scores as when each task has it. Texts have clashing column names."""
    texts = documents([prose(40, i) for i in range(30)] + [prose(40, 1)] * 20 + ["", None, "a", ("a b", None, "x"), (prose(30, 7), "fr", "x")])
    texts = texts.selectExpr("*", "1 AS quality", "2 AS text_key", "3 AS key", "4 AS lang_number", "5 AS median", "6 AS cross_entropy")
    near, far = (perplexity.rate_quality(texts, model_limit=limit).orderBy("doc_id").collect() for limit in (1 << 20, 0))
    assert len(near) == len(far) == 55 and near[0].asDict().keys() == {*texts.columns}
    for a, b in zip(near, far):
        x, y = a["quality"].asDict(), b["quality"].asDict()
        assert x.pop("cross_entropy") == pytest.approx(y.pop("cross_entropy"), abs=1e-6) and x == y
        assert a["text"] == b["text"] and (a["key"], a["median"]) == (3, 5)


def test_bands_follow_the_scores_of_each_language(documents):
    clean = [english(60, i) for i in range(300)]
    # Made up for the test: text of another language, and words of random letters.
    foreign = [prose(60, i) for i in range(5)]
    draw = random.Random(4)
    letters = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(300)]
    odd = [" ".join(letters[i:i + 60]) for i in range(0, 300, 60)]
    kept = [r["quality"]["kept"] for r in perplexity.rate_quality(documents(clean + foreign + odd)).orderBy("doc_id").collect()]
    assert kept == [True] * 300 + [False] * 10


def plain_model(texts, order=perplexity.ORDER):
    """Interpolated modified Kneser-Ney by its definition: the probability of each n-gram's last byte, by n-gram."""
    grams = Counter(data[i:i + order] for t in texts for data in [b"\n" * (order - 1) + t.encode() + b"\n"] for i in range(len(data) - order + 1))
    levels = [grams]
    while len(next(iter(levels[0]))) > 1:
        levels.insert(0, Counter(g[1:] for g in levels[0]))
    shorter = None
    for level in levels:
        n = Counter(level.values())
        cuts = perplexity.discounts([n[k] for k in (1, 2, 3, 4)])
        total, left, p = Counter(), Counter(), {}
        for g, c in level.items():
            total[g[:-1]] += c
            left[g[:-1]] += cuts[min(c, 3) - 1]
        for g, c in level.items():
            p[g] = (c - cuts[min(c, 3) - 1] + left[g[:-1]] * (shorter[g[1:]] if shorter else 1 / 256)) / total[g[:-1]]
        shorter = p
    return shorter


def test_model_matches_its_definition(documents):
    texts = [prose(200, i) for i in range(20)]
    rows = perplexity.model_probabilities(perplexity.count_ngrams(documents(texts + texts[:5]))).collect()
    want = plain_model(texts)
    got = {(r["key"] & ((1 << 8 * perplexity.ORDER) - 1)).to_bytes(perplexity.ORDER, "big"): r for r in rows}
    assert got.keys() == want.keys()
    assert all(r["p"] == pytest.approx(want[g], rel=1e-9) for g, r in got.items())
    assert all(r["held_out_p"] < r["p"] if r["n"] == 1 else r["held_out_p"] == r["p"] for r in rows)


# Benchmark passages.
def overlap(text, items):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    words, covered, found = find(lower(text)), set(), set()
    for item, passage in items:
        own = find(lower(passage))
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[k:k + size]:
                    covered.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(covered), sorted(found)


def test_contamination_matches_all_windows(spark, documents):
    items = [(i, prose(30, 100 + i)) for i in range(8)] + [(20, "Short, question?"), (21, "one"), (22, None), (23, "..."), (20, prose(14, 5))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [prose(60, 1), prose(20, 2) + " " + items[0][1].upper() + "! " + prose(20, 3), " ".join(items[1][1].split()[3:16]),
             " ".join(items[1][1].split()[3:15]), "a short question", "One", "", None, items[2][1] + " " + items[2][1], prose(14, 5)]
    rows = decontamination.find_contamination(documents(texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r["contamination"]) for r in rows] == [overlap(t, [i for i in items if i[1]]) for t in texts]
    empty = decontamination.find_contamination(documents(texts), benchmark.limit(0)).collect()
    assert all(r["contamination"]["n_hit"] == 0 for r in empty)


# Repeated text.
def test_repeats_match_all_strings(spark):
    long, short = prose(120, 1)[:420], prose(120, 2)[:380]
    texts = ["a" * 1000, "ab" * 250, long + "x" + long, "zz" + long + "q", short + "1", short + "2", long[:300], "q" * 400, "r" * 401,
             "", None, prose(200, 7), prose(200, 7), prose(200, 7)[50:] + "end"]
    rows = repeats.find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=400).collect()
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    for r in rows:
        text = data[r["id"]]
        gone = {j for i in range(len(text) - 399) if count[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        assert tuple(r)[1:] == (len(text), len(gone), runs, hashlib.sha256(kept).hexdigest())
    assert repeats.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
