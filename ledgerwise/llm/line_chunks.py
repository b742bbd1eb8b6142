"""Remove passages that repeat across documents, in whole lines.

Two kinds of line runs are looked for. A text is cut into chunks where a hash rolling over two
lines hits a fixed value, so that inserting or removing lines elsewhere leaves the cuts inside a
passage in place. And from each line on, as well as up to each line, the shortest run that holds
``RUN_WORDS`` words counts, wherever the cuts fall, so that all lines with words of a repeated
passage of that size are in a run that repeats. Runs are named by a hash and grouped by name.
Runs of one document that have their first occurrence in the same place of the same document are
then compared with it byte by byte, all their lines at once. What is equal goes, and the first
occurrence stays. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import whole_row

#: Lines that a chunk has on average.
MEAN_LINES = 3
#: A chunk needs so many words, so that the labels of a form or a table's heads stay.
CHUNK_WORDS = 10
#: A run of lines with so many words is a passage, be it a single line.
RUN_WORDS = 50
#: What parts words.
GAP_PATTERN = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _run(first: Column, last: Column) -> Column:
    """A run of lines as one number, which sorts by the first line."""
    return first.cast("long") * (1 << 32) + last


def _first(run: Column) -> Column:
    return F.shiftright(run, 32).cast("int")


def _last(run: Column) -> Column:
    return run.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def _chunks(lines: Column, words: Column) -> Column:
    """The text's chunks of two lines and ``CHUNK_WORDS`` words or more."""
    def between(hashes: Column) -> Column:
        cut = lambda n: (n == 0) | (F.pmod(F.xxhash64(F.get(hashes, n - 1), F.get(hashes, n - 2)), F.lit(MEAN_LINES)) == 0)
        return _let(F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), cut), lambda starts: F.transform(starts, lambda start, n: _run(start, F.coalesce(F.get(starts, n + 1), F.size(hashes)) - 1)))

    full = lambda run: F.aggregate(F.slice(words, _first(run) + 1, _last(run) - _first(run) + 1), F.lit(0), lambda held, n: held + n) >= CHUNK_WORDS
    return F.filter(_let(F.transform(lines, lambda line: F.xxhash64(line)), between), lambda run: (_first(run) < _last(run)) & full(run))


def _words(line: Column) -> Column:
    """Number of a line's words, or some number from ``RUN_WORDS`` on if it has so many."""
    # the last piece is the unsplit rest, and the first is empty if the line begins with a gap
    return F.size(F.array_remove(F.split(line, GAP_PATTERN, RUN_WORDS + 2), ""))


def _lines_for_a_run(words: Column) -> Column:
    """How many of these lines it takes to hold ``RUN_WORDS`` words; null if all are too few."""
    more = lambda held, n: F.when(held["words"] >= RUN_WORDS, held).otherwise(F.struct((held["words"] + n).alias("words"), (held["lines"] + 1).alias("lines")))
    return F.aggregate(words, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), more, lambda held: F.when(held["words"] >= RUN_WORDS, held["lines"]))


def _wordy_runs(counts: Column) -> Column:
    """The shortest runs of ``RUN_WORDS`` words or more from each line on and up to each line."""
    def runs(full: Column, words: Column) -> Column:
        # mostly a few lines are enough
        onward = lambda n: F.coalesce(*[_lines_for_a_run(F.slice(words, n + 1, F.lit(most))) for most in (2, RUN_WORDS)])
        back = lambda n: F.coalesce(*[_lines_for_a_run(F.reverse(F.slice(words, F.greatest(n + 2 - most, F.lit(1)), F.least(n + 1, F.lit(most))))) for most in (2, RUN_WORDS)])
        # each run also with the empty lines before it, which may repeat as well
        wide = lambda first, last: F.array(_run(F.get(full, first), F.get(full, last)), _run(F.coalesce(F.get(full, first - 1), F.lit(-1)) + 1, F.get(full, last)))
        found = lambda count, first, last: F.when(count.isNotNull(), wide(first, last))
        either = lambda line, n: F.array(_let(onward(n), lambda count: found(count, n, n + count - 1)), _let(back(n), lambda count: found(count, n - count + 1, n)))
        return F.flatten(F.array_compact(F.flatten(F.transform(full, either))))

    # lines without words are left out, so that a run takes RUN_WORDS of the others at most
    full = F.filter(F.sequence(F.lit(0), F.size(counts) - 1), lambda n: F.get(counts, n) > 0)
    return _let(full, lambda full: _let(F.array_remove(counts, 0), lambda words: runs(full, words)))


def _name(content: Column) -> Column:
    """Sixteen bytes that tell which runs may be equal."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def _named_runs(text: Column) -> Column:
    """``run`` and ``name`` of all runs of a text that may go."""
    def named(lines: Column, words: Column) -> Column:
        runs = F.sort_array(F.array_distinct(F.concat(_chunks(lines, words), _wordy_runs(words))))
        content = lambda run: F.array_join(F.slice(lines, _first(run) + 1, _last(run) - _first(run) + 1), "\n")
        return F.transform(runs, lambda run: F.struct(run.alias("run"), _name(content(run)).alias("name")))

    return _let(F.split(text, "\n", -1), lambda lines: _let(F.transform(lines, _words), lambda words: named(lines, words)))


def _numbers(runs: Column) -> Column:
    """Numbers of all lines in these runs."""
    return F.array_distinct(F.flatten(F.transform(runs, lambda run: F.sequence(_first(run), _last(run)))))


def _content(text: Column, runs: Column, shift: Column) -> Column:
    """The lines that stand ``shift`` lines after those of the runs."""
    return _let(F.split(text, "\n", -1), lambda lines: F.array_join(F.transform(_numbers(runs), lambda n: F.get(lines, n + shift)), "\n"))


def _without(text: Column, runs: Column) -> Column:
    """The text without the lines of these runs."""
    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), _numbers(runs))
        return F.array_join(F.transform(kept, lambda n: F.get(lines, n)), "\n")

    return _let(F.split(text, "\n", -1), left)


def without_repeated_chunks(docs: DataFrame, text: str = "text", removed: str = "removed_chunks") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and their number in ``removed``.

    A passage is a chunk of several lines with ``CHUNK_WORDS`` words or more, or a run of lines
    with ``RUN_WORDS`` words or more; those that overlap count as one. The first occurrence is the
    one that comes first in the input. All rows stay; a text of nothing but repeats becomes empty,
    and a null text stays null. Repeated rows are repeats like any other. Runs whose names are equal
    by chance stay. A column named as ``removed`` is replaced.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("id"), whole_row(docs))
    # the outer form keeps Spark from testing for empty arrays first, which would name all runs twice
    placed = rows.where(F.col("row")[text].isNotNull()).select("id", F.inline_outer(_named_runs(F.col("row")[text]))).where("name IS NOT NULL")
    place = F.monotonically_increasing_id()
    repeated = placed.withColumn("place", place).groupBy("name").agg(F.count("*").alias("times"), F.min_by("id", "place").alias("home"), F.min_by("run", "place").alias("home_run")).where("times > 1")
    copies = placed.join(repeated.drop("times"), "name").where("id != home OR run != home_run")
    aligned = copies.groupBy(F.col("id").alias("copy"), "home", (_first(F.col("home_run")) - _first(F.col("run"))).alias("shift")).agg(F.sort_array(F.collect_set("run")).alias("runs"))
    # both joins take the rows whole, so that Spark shuffles the texts once for the two
    whole = _let(F.col("row"), lambda row: row)
    originals = aligned.join(rows, F.col("home") == F.col("id")).select("copy", F.struct("runs", _content(whole[text], F.col("runs"), F.col("shift")).alias("content")).alias("original"))
    found = originals.groupBy(F.col("copy").alias("id")).agg(F.collect_list("original").alias("originals"))
    equal = F.filter("originals", lambda original: original["content"] == _content(whole[text], original["runs"], F.lit(0)))
    gone = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda original: original["runs"]))))
    joined = rows.join(found, "id", "left").select(whole.alias("row"), F.when(F.size(gone) > 0, gone).alias("gone"))
    # a run that starts after all before it have ended is another passage
    count = lambda so_far, run: F.struct((so_far["cuts"] + (_first(run) > so_far["end"]).cast("int")).alias("cuts"), F.greatest(so_far["end"], _last(run)).alias("end"))
    cuts = F.aggregate("gone", F.struct(F.lit(0).alias("cuts"), F.lit(-1).alias("end")), count)["cuts"]
    new = {text: F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(_without(F.col("row")[text], F.col("gone"))), removed: F.coalesce(cuts, F.lit(0))}
    names = [*[c for c in docs.columns if c != removed], removed]
    return joined.select(*[new.get(c, F.col("row")[c] if c != removed else None).alias(c) for c in names])
