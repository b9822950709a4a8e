"""Removal of repeated passages, by pieces of neighbouring lines.

Two kinds of pieces are looked up in the whole corpus:

* Chunks.  A hash rolls over the lines of a text and decides from two neighbouring lines alone
  whether a chunk ends between them, so text inserted above a passage doesn't shift the chunks
  inside it.  A chunk counts if it has two lines and ``CHUNK_WORDS`` words at least: headings,
  closing braces and other short lines may well repeat.
* Runs.  From every line on, the lines down to the one that makes ``PASSAGE_WORDS`` words full, and the
  same upwards.  Whatever stands around a passage of so many words, each of its lines is in
  a run that lies wholly inside it.

A piece that occurs more than once stays where it occurs first and goes everywhere else, after
its lines were compared byte by byte.  Single ordinary lines stay.

Everything is built-in Spark.  Pieces are rows of numbers: a hash, and where the piece is.  Texts are
read again only for the lines that the first occurrence of a piece has, and move once, to be cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.tables import corpus, stored

LINES_PER_CHUNK = 3  # on average
CHUNK_WORDS = 20
PASSAGE_WORDS = 50
BLANK = " \t\x0b\f\r\n"
SIEVE_BITS = 1 << 26
PLACE = 1 << 32  # a piece's first line times this, plus its number of lines


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def lines_of(text: Column) -> Column:
    """Lines with a word, each with the blank lines below it.  The first can be blank."""
    return F.split(text, r"\n(?=[ \t\x0B\f\r]*[^ \t\x0B\f\r\n])", -1)


def bare(line: Column) -> Column:
    """A line without blanks at its end, which don't matter when lines are compared."""
    return F.rtrim(line, F.lit(BLANK))


def times(text: Column, char: str) -> Column:
    """How often an ASCII character occurs."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))


def words_in(line: Column) -> Column:
    """Words of a line without blanks at its end, if single blanks stand between them."""
    return F.when(line == "", 0).otherwise(times(F.ltrim(line), " ") + times(line, "\t") + 1)


def run_lengths(words: Column) -> Column:
    """For each place in ``words``, how many numbers from there first add up to ``PASSAGE_WORDS``; 0 if all don't."""
    def length(own: Column, i: Column) -> Column:
        def further(state: Column, n: Column) -> Column:
            open_ = state["sum"] < PASSAGE_WORDS
            return F.struct(F.when(open_, state["sum"] + n).otherwise(state["sum"]).alias("sum"), (state["lines"] + open_.cast("int")).alias("lines"))

        start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("lines"))
        below = F.aggregate(F.slice(words, i + 1, PASSAGE_WORDS), start, further, lambda s: F.when(s["sum"] >= PASSAGE_WORDS, s["lines"]).otherwise(0))
        return F.when(own >= PASSAGE_WORDS, 1).otherwise(below)

    return F.transform(words, length)


def place(start: Column, lines: Column) -> Column:
    return start.cast("long") * PLACE + lines


def pieces_of(hashes: Column, words: Column) -> Column:
    """Places of all runs, and of chunks that aren't made of runs, in a text of these lines."""
    def chunks(starts: Column) -> Column:
        ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(hashes)))
        fits = lambda p: F.aggregate(F.slice(words, (p / PLACE).cast("int") + 1, F.pmod(p, F.lit(PLACE)).cast("int")), F.lit(0), lambda a, b: a + b).between(CHUNK_WORDS, PASSAGE_WORDS - 1)
        return F.filter(F.zip_with(starts, ends, lambda a, b: place(a, b - a)), lambda p: (F.pmod(p, F.lit(PLACE)) > 1) & fits(p))

    down = F.transform(run_lengths(words), lambda n, i: F.when(n > 0, place(i, n)))
    up = F.transform(once(F.reverse(words), run_lengths), lambda n, i: F.when(n > 0, place(F.size(words) - i - n, n)))
    borders = F.filter(F.transform(hashes, lambda h, i: F.when((i == 0) | (F.pmod(F.xxhash64(h, F.get(hashes, i - 1)), F.lit(LINES_PER_CHUNK)) == 0), i)), F.isnotnull)
    return F.filter(F.array_distinct(F.concat(down, up, once(borders, chunks))), F.isnotnull)


def pieces(docs: DataFrame) -> DataFrame:
    """``id``, ``key``, ``start`` and ``lines`` of every piece of ``docs`` (id, text)."""
    lines = docs.select("id", F.transform(lines_of(F.col("text")), bare).alias("lines"))
    numbers = lines.select("id", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"), F.transform("lines", words_in).alias("words"))
    first, count = lambda p: F.floor(p / PLACE).cast("int"), lambda p: F.pmod(p, F.lit(PLACE)).cast("int")
    # Keys are made before the rows, each of which would carry all hashes of its text otherwise.
    keyed = F.transform(pieces_of(F.col("hashes"), F.col("words")), lambda p: F.struct(
        F.xxhash64(F.slice("hashes", first(p) + 1, count(p))).alias("key"), first(p).alias("start"), count(p).alias("lines")))
    return numbers.select("id", F.explode(keyed).alias("piece")).select("id", "piece.*")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, and a few others.

    A bitmap of ``SIEVE_BITS`` bits, whatever the number of ids, goes to the texts, so that they
    needn't move.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("part", F.bitmap_bucket_number(spot)).join(F.broadcast(bits), "part")
    return found.where(F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1).drop("part", "bits")


def numbered(line: Column, text: Column) -> Column:
    return F.concat(line.cast("string"), F.lit(":"), text)


def without_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of its texts, and ``removed_chunks``, in how many places.

    The first occurrence, by id and place, stays.  A text can end up empty.  Null texts stay
    null.  Rows that repeat an id count as one document and keep the same passages;
    rows without an id are left as they are, and an empty table stays empty.  Other columns pass
    through, except that a column called ``removed_chunks`` is replaced.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keys = stored(pieces(texts), "passage-keys")
    repeated = keys.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first")).where("n > 1").drop("n")
    # In a text that repeats its own lines, copies that overlap the first occurrence would eat into it.
    copies = keys.join(repeated, "key").where("id <> first.id or start >= first.start + lines")
    # Each line that goes, with an equal one that an earlier place has.
    gone = copies.select("id", "start", "first", F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("i")).groupBy(
        "id", (F.col("start") + F.col("i")).alias("line")).agg(F.min(F.struct(F.col("first.id"), (F.col("first.start") + F.col("i")).alias("line"))).alias("held"))
    gone = stored(gone.select("id", "line", F.col("held.id").alias("held_id"), F.col("held.line").alias("held_line")), "repeated-lines")

    held = gone.select(F.col("held_id").alias("id"), F.col("held_line").alias("line")).distinct()
    known = with_ids(texts, held.select("id").distinct()).select("id", F.posexplode(lines_of(F.col("text"))).alias("line", "text"))
    known = stored(known.join(held, ["id", "line"]).select(F.col("id").alias("held_id"), F.col("line").alias("held_line"), bare(F.col("text")).alias("text")).distinct(), "kept-lines")
    cuts = gone.join(known, ["held_id", "held_line"]).groupBy("id").agg(F.collect_set(numbered(F.col("line"), F.col("text"))).alias("__gone"))

    # A line is cut only where place and bytes agree with what was found.
    def cut(lines: Column) -> Column:
        found = F.array_intersect(F.transform(lines, lambda line, i: numbered(i, bare(line))), F.col("__gone"))
        return once(F.transform(found, lambda line: F.substring_index(line, ":", 1).cast("int")), lambda at: F.struct(
            F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), at), lambda i: F.get(lines, i)), "\n").alias("text"),
            (F.size(at) - F.size(F.array_intersect(at, F.transform(at, lambda i: i + 1)))).alias("n")))

    joined = docs.drop("removed_chunks").join(cuts.withColumnRenamed("id", "__id"), F.col(id_col) == F.col("__id"), "left")
    joined = joined.withColumn("__cut", F.when(F.col("__gone").isNotNull(), once(lines_of(F.col(text_col)), cut)))
    return joined.withColumns({
        text_col: F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.col("__cut.text")),
        "removed_chunks": F.coalesce("__cut.n", F.lit(0)),
    }).drop("__id", "__gone", "__cut")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Texts of ``documents`` without the passages that an earlier document already has."""
    return without_repeated_chunks(corpus(spark, root, "documents").select("doc_id", "text"))
