"""Each corpus operator against a plain version of itself, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerwise.llm import decontamination, extraction, language_model, line_chunks, mixing, sharding, simhash, token_counts, toxicity, vectors
from ledgerwise.llm.labelled_pages import labelled_pages

SHAPE = "doc_id long, text string, source string, row string, key int"  # the last two clash with working names


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma", "delta", "école", "x1", "the", "of", "zig,", "zag."]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 5, 30, 80]))) for _ in range(60)]
    texts = [*made, made[3], made[3], made[9] + " more", None, "", "  \n\t ", "word " * 3000]
    return [(n, text, rng.choice(["a", "a", "a", "b", None]), "r", n) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SHAPE).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def words_of(text):
    return (text or "").lower().split()


def test_fingerprints_and_groups_match_all_pairs(docs, none, rows):
    def plain(text):
        words = words_of(text)
        shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    prints, group = {r[0]: plain(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:  # the smallest id spreads along the links
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {n: (prints[n], group[n]) for n in group}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicate_groups(none).count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    texts = [(7, "one two three four"), (7, "one two three four"), (None, "one two three four"), (None, "quite another text here"), (None, "quite another text here"), (7, "a third one that differs")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([texts[0], texts[3], texts[5]], key=str)


def test_near_prints_loses_no_pair(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 40)
    prints = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 63, (12, 2))})
    found = {(min(r), max(r)) for r in map(tuple, simhash.near_prints(spark.createDataFrame([(p,) for p in prints], "print long"), 2).collect())}
    assert found == {(a, b) for n, a in enumerate(prints) for b in prints[n + 1 :] if (a ^ b).bit_count() <= 2}


def test_benchmark_passages_are_found_and_cut(spark, docs, none, rows):
    items = [(1, rows[2][1] or ""), (2, "Alpha BETA"), (3, None), (None, "gamma delta école"), (2, "...")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: [w for w in "".join(c.lower() if c.isalnum() else " " for c in text or "").split()]
    windows = {tuple(w[n : n + 4]): None for _, t in items if (w := split(t)) for n in range(max(1, len(w) - 3))}
    for row in decontamination.benchmark_overlap(docs, bench, window=4).collect():
        words, hit = split(rows[row.doc_id][1]), set()
        for window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
        spans = zip(row.hits[::2], row.hits[1::2])
        assert (row.n_words, {n for a, b in spans for n in range(a, b)}) == (len(words), hit)
    clean = decontamination.without_benchmark(docs, bench, window=4)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert decontamination.benchmark_overlap(clean, bench, window=4).where("size(hits) > 0").count() == 0
    assert decontamination.benchmark_overlap(none, bench).count() == 0
    assert decontamination.benchmark_overlap(docs, bench.limit(0)).where("size(hits) > 0").count() == 0


@pytest.mark.parametrize("block_words", [3, 400_000])
def test_items_with_text_ids_in_one_or_many_blocks(spark, docs, rows, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = {"b": " ".join((rows[2][1] or "").split()[:6]), "a": "alpha BETA", "10": "gamma delta école the", "9": "no such passage here"}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = lambda text: "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    found = decontamination.benchmark_overlap(docs, bench, window=4)
    for row in found.collect():
        text = f" {' '.join(split(rows[row.doc_id][1]))} "
        within = lambda words: any(f" {' '.join(words[n : n + 4])} " in text for n in range(max(1, len(words) - 3)))
        assert row["items"] == sorted(name for name, item in items.items() if within(split(item)))
    assert decontamination.benchmark_overlap(decontamination.without_benchmark(docs, bench, window=4), bench, window=4).where("size(hits) > 0").count() == 0


def test_exact_scores_and_a_model_that_beats_them(docs, none, rows):
    learn = [words_of(r[1]) + [None] for r in rows if r[0] % 5]
    counts = Counter(word for text in learn for word in text)
    total = sum(counts.values())
    found = language_model.score_texts(docs, docs.where("doc_id % 5 != 0")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = words_of(rows[row.doc_id][1]) + [None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert row.base_score == pytest.approx(base) and (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.score <= 0
    assert language_model.score_texts(docs, none).count() == len(rows)


def test_scores_do_not_depend_on_how_much_of_the_filter_is_sent_at_once(docs, monkeypatch):
    scores = lambda: {r.doc_id: r.score for r in language_model.score_texts(docs, docs.where("doc_id % 5 != 0")).collect()}
    monkeypatch.setattr(language_model, "RANGE_NGRAMS", 2000)
    whole = scores()
    monkeypatch.setattr(language_model, "MOST_BYTES", 40)
    assert scores() == pytest.approx(whole)


def test_a_larger_filter_takes_no_more_passes_over_the_texts(spark, docs, monkeypatch):
    def jobs(group):
        spark.sparkContext.setJobGroup(group, group)
        scores = {r.doc_id: r.score for r in language_model.score_texts(docs, docs.where("doc_id % 5 != 0")).collect()}
        spark.sparkContext.setJobGroup("other", "other")
        return scores, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    monkeypatch.setattr(language_model, "RANGE_NGRAMS", 200)
    monkeypatch.setattr(language_model, "MOST_BYTES", 1 << 20)
    few, expected = jobs("large parts")
    monkeypatch.setattr(language_model, "MOST_BYTES", 400)
    many, found = jobs("small parts")
    assert found == expected and many == pytest.approx(few)


def test_rows_to_learn_from_can_be_a_condition(docs):
    some = F.col("doc_id") % 5 != 0
    scores = lambda learn: {r.doc_id: r[1:] for r in language_model.score_texts(docs, learn).collect()}
    expected = scores(docs.where(some))
    assert {n: pytest.approx(x) for n, x in expected.items()} == scores(some)


def test_filter_counts_are_never_too_low():
    keys, counts = language_model.mix(np.arange(1, 5001, dtype=np.uint64)), np.arange(1, 5001)
    cells = language_model.fill_slice(keys, counts)
    found = language_model.CountFilter.of([(0, cells.tobytes())], np.array([len(cells)]))
    assert (language_model.level_of(np.maximum(1, found.counts(keys))) >= language_model.level_of(counts) - 1).all()
    assert (found.counts(language_model.mix(np.arange(10**6, 10**6 + 5000, dtype=np.uint64))) > 0).mean() < 0.1


def test_mixing_meets_targets_and_repeats_itself(docs, none, rows):
    found = {r.doc_id: r for r in mixing.mixed_sizes(docs, (3, 1, 2)).collect()}
    sizes = Counter()
    for n, text, source, *_ in rows:
        assert found[n].size == len(words_of(text)) and found[n].taken in (0, found[n].size, 2 * found[n].size)
        sizes[source] += found[n].size
    assert sum({s: found[r[0]].target for r in rows for s in [r[2]]}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(found[n].target <= 2 * sizes[source] + 1e-6 for n, _, source, *_ in rows)
    mixed = mixing.mix(docs, (3, 1, 2))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.where("size(split(trim(text), ' ')) > 1").collect()) == {n: r.taken // r.size for n, r in found.items() if r.size > 1 and r.taken}
    assert mixing.mixed_sizes(none, (1,)).count() == 0


def test_shards_are_gapless_and_grow_by_moving_into_the_new_one(docs, none):
    found = sharding.shard_slots(docs.union(docs.where("doc_id < 9")), 4).toPandas()
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert ((found["shard"] == found["grown_shard"]) | (found["grown_shard"] == 4)).all()
    keys = np.arange(20_000) * 7919
    assert np.bincount(sharding.jump_hash(keys, 10)).min() > 1700
    assert sharding.shard_slots(none, 4).count() == 0 and sharding.with_shard(docs, 4).columns == [*docs.columns, "shard"]


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 12))
    made = [(int(n), (base[n % 30] + rng.normal(size=12) * 0.08).tolist(), int(n % 3)) for n in range(240)]
    odd = [(300, made[0][1], 0), (301, None, 1), (302, [0.0] * 12, 1), (303, [math.nan] * 12, 1), (304, made[0][1], None), (305, [1.0, None], 1), (306, [], 1)]
    found = {r.vec_id: r for r in vectors.embedding_groups(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int")).collect()}
    sound = made + odd[:1]
    unit = np.array([v for _, v, _ in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for *_, x in sound])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    exact = near.sum(1) - 1
    links = np.array([found[n].n_links for n, *_ in sound])
    assert len(found) == len(made + odd) and (links == exact).all() and exact.sum() > 0
    assert all((found[n].n_links, found[n].component_id) == (0, n) for n in range(301, 307))


@pytest.mark.parametrize("least", [0.98, 0.95])
def test_no_link_is_lost_in_a_dense_cone(spark, least):
    unit = np.random.default_rng(2).normal(size=(1500, 8)) * 0.12 + np.eye(8)[0]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    made = spark.createDataFrame([(n, v.tolist(), 0) for n, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vectors.embedding_groups(made, least).collect()}
    assert [found[n] for n in range(len(unit))] == ((unit @ unit.T >= least).sum(1) - 1).tolist()


def test_repeated_passages_go_once(spark, docs, none):
    passage = "\n".join(f"line {n} of a passage" for n in range(30))
    made = spark.createDataFrame([(1, f"own start\n{passage}\nown end", "x"), (2, f"other\nstart\n{passage}\nother end", "y"), (3, None, "z"), (4, "single", "w"), (5, "single", "v")], "doc_id int, text string, removed_chunks string").coalesce(1)
    found = {r.doc_id: r for r in line_chunks.without_repeated_chunks(made).collect()}
    assert found[1].text.count("\n") == 31 and found[1].removed_chunks == 0
    assert found[2].text == "other\nstart\nother end" and found[2].removed_chunks == 1
    assert found[3].text is None and found[4].text == found[5].text == "single"
    assert line_chunks.without_repeated_chunks(none).count() == 0


def test_repeated_long_line_goes_from_among_other_lines(spark):
    long = " ".join(f"word{n}" for n in range(50))
    texts = [f"a\n\n{long}\nb\n", f"c\n{long}\n\nd", long, f"{long} more\n{long}\n{long}", f"{long[:-7]}\ne", f"{long[:-7]}\nf", ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    found = [(r.text, r.removed_chunks) for r in line_chunks.without_repeated_chunks(made).orderBy("doc_id").collect()]
    assert found == [(texts[0], 0), ("c\n\nd", 1), ("", 1), (f"{long} more", 2), (texts[4], 0), (texts[5], 0), ("", 0)]


def test_repeated_passages_of_a_few_short_lines_go_whole(spark):
    rng = random.Random(6)
    own = lambda: " ".join(str(rng.random()) for _ in range(rng.randint(1, 12)))
    texts, left = [], []
    for lines in [2, 3, 4, 5, 6] * 8:
        sizes = [50 // lines + 1 + rng.randint(0, 9) for _ in range(lines)]
        passage = "\n".join(" ".join(str(rng.random()) for _ in range(size)) + "\n" * (n % 3 == 1 and n + 1 < lines) for n, size in enumerate(sizes))
        for again in (False, True):
            above, below = own(), own()
            texts.append(f"{above}\n{passage}\n{below}")
            left.append((f"{above}\n{below}", 1) if again else (texts[-1], 0))
    short = " ".join(["few"] * 24)
    texts += [f"{start}{short}\n\n{short} {n}{end}" for n, (start, end) in enumerate([("", ""), ("", "\nx"), ("a\n", ""), ("b\n", "\ny")])]  # too few words repeat
    left += [(text, 0) for text in texts[-4:]]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    assert [(r.text, r.removed_chunks) for r in line_chunks.without_repeated_chunks(made).orderBy("doc_id").collect()] == left


def test_runs_with_equal_names_are_compared(spark, monkeypatch):
    texts = ["\n".join(f"{letter}{n} " * 30 for n in range(10, 13)) for letter in "abca"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    left = lambda: [r.text for r in line_chunks.without_repeated_chunks(made).orderBy("doc_id").collect()]
    assert left() == [*texts[:3], ""]
    monkeypatch.setattr(line_chunks, "_name", lambda content: F.length(content).cast("string").cast("binary"))
    assert left()[:3] == texts[:3]  # nothing goes that isn't repeated


def test_few_words_over_several_lines_are_no_passage(spark):
    form = "Name:\nDate:\nSigned:"
    texts = [f"{n} first\n{form}\n{n} last" for n in range(30)] + [form] * 3
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in line_chunks.without_repeated_chunks(made).orderBy("doc_id").collect()] == texts


def test_toxicity_knows_unseen_misspellings(spark):
    rng = random.Random(2)  # "grubble" stands for an insult
    text = lambda bad: " ".join(rng.choices(["plain", "words", "of", "every", "day", "talk", "again"], k=40) + (["grubble" + rng.choice(["", "s", "r"])] * 2 if bad else []))
    docs = spark.createDataFrame([(n, text(n % 2)) for n in range(200)], "doc_id long, text string")
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert model.score(b"talk of every day you grubblez again") > 0.5 > model.score(text(0).encode())
    assert 0 <= model.score(None) == model.score(b"") < 0.5
    assert toxicity.without_toxic(docs, model).count() == 100
    for labels in (none_marked := docs.select("doc_id", F.lit(0).alias("toxic")), none_marked.withColumn("toxic", F.lit(1)), none_marked.limit(0)):
        assert toxicity.without_toxic(docs, toxicity.train(docs, labels)).count() == docs.count()


def test_main_text_of_unseen_pages():
    model, right = extraction.train(labelled_pages(300)), 0
    for html, marks in labelled_pages(100, seed=5):
        right += model.label(extraction.blocks(html)) == marks
    assert right >= 90
    assert model.main_text(None) == model.main_text("") == ""
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>two\n three<p>Four.</article><div class=comments><p>Nice!</div><script>x('</p>')</script>"
    assert model.main_text(page) == "A & B\n\nOne two three\n\nFour."
    assert model.main_text(page.replace("<article>", '<svg class="icon" /><article>')) == model.main_text(page)
    bare = "<body><div class=menu><a href=x>Home</a></div>The article stands in the body itself.<p>It has more to say.</p><div class=footer>© us</div></body>"
    assert extraction.train(labelled_pages()).main_text(bare) == "The article stands in the body itself.\n\nIt has more to say."


def test_broken_markup_is_read_in_one_pass():
    text = lambda page: [block.text for block in extraction.blocks(page)]
    for part in ("<a", "x<", '<a "', "<a b ", "<!-- ", "<a 'b\">"):  # takes hours if the time grows with the square
        text(part * 300_000)
    assert text("<p>One<!-- a > b") == ["One"] and text("a > b <!-- c") == ["a > b"] and text("a<!-- > -->b<!---->c < d") == ["abc < d"]


def test_edited_counts_equal_a_full_count(spark, docs, none, rows):
    ranks = token_counts.load_ranks(spark)
    edit = F.struct(F.col("key").alias("start"), F.lit(7).alias("length"), F.lit(" new 's\n\n words").alias("text"))
    counted = token_counts.count_tokens(docs.withColumn("edits", F.array(edit, edit)), ranks, "edits").collect()
    encode = token_counts.PieceCounts(ranks.value).encode
    for row in counted:
        text = rows[row.doc_id][1] or ""
        assert row.n_tokens == len(encode(text))
        for _ in range(2):
            text = text[: row.doc_id] + " new 's\n\n words" + text[row.doc_id + 7 :]
        assert row.edited_tokens == len(encode(text)) and sum(row.leaf_chars) == len(text)
    assert token_counts.count_tokens(none, ranks).count() == 0


def test_later_edits_start_from_stored_leaves(spark, docs, rows):
    ranks = token_counts.load_ranks(spark)
    encode = token_counts.PieceCounts(ranks.value).encode
    edit = lambda start, length, text: F.struct(start.alias("start"), F.lit(length).alias("length"), F.lit(text).alias("text"))
    first = docs.withColumn("edits", F.array(edit(F.col("key") * 3, 5, "put in " * 400), edit(F.lit(None).cast("int"), 1, "x"), edit(F.lit(-4), 2, None)))
    counted = token_counts.count_tokens(first, ranks, "edits").select("doc_id", "edited_tokens", "leaf_chars", "leaf_tokens")
    later = first.withColumn("text", token_counts.edited_text(F.col("text"), F.col("edits"))).join(counted, "doc_id")
    later = later.withColumn("edits", F.array(edit(F.col("key") * 40, 9, "'s  new")))
    texts = {r.doc_id: (r.text, r.after, r.edited_tokens) for r in later.withColumn("after", token_counts.edited_text(F.col("text"), F.col("edits"))).collect()}
    for n, text, *_ in rows:
        text = (text or "")[: n * 3] + "put in " * 400 + (text or "")[n * 3 + 5 :]
        assert texts[n][0] == text[2:] and texts[n][1] == text[2:][: n * 40] + "'s  new" + text[2:][n * 40 + 9 :]
    for row in token_counts.count_tokens(later, ranks, "edits", leaves=("leaf_chars", "leaf_tokens")).collect():
        before, after, tokens = texts[row.doc_id]
        assert row.n_tokens == tokens == len(encode(before)) and row.edited_tokens == len(encode(after))
        assert row.encoded_chars < 4 * token_counts.LEAF and max(row.leaf_chars) < 3 * token_counts.LEAF


def test_edits_of_a_tree_keep_its_sums():
    rng = random.Random(8)
    counted = type("Lengths", (dict,), {"__missing__": lambda self, piece: len(piece) // 3 + 1})()
    text = ""
    tree = token_counts.CountTree.of(text, counted)
    for _ in range(1500):
        new = "".join(rng.choices(["a", " ", "'s", "word ", "  \n", "12", "."], k=rng.choice([0, 3, 40, 600])))
        text, _ = tree.edit(text, rng.randint(0, len(text) + 3), rng.choice([0, 5, 900, 3000]), new, counted)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), token_counts.CountTree.of(text, counted).tokens[1])
