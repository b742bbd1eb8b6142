"""Stores that belong together: those that share phones, and those that a tracker row names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


# ---- groups of linked stores --------------------------------------------------------------

def phone_digits(phone: Column) -> Column:
    """The last ten digits of a phone number; NULL if there are fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def shared_phone_links(store_phones: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all stores (``bid``) with the same ``phone``.

    Every store is linked to the phone's smallest store only, so a phone of n stores gives
    n - 1 links and not one for each two of them.
    """
    phones = store_phones.where("phone IS NOT NULL").select("bid", "phone").distinct()
    first = phones.groupBy("phone").agg(F.min("bid").alias("b"))
    return phones.join(first, "phone").where("bid != b").select(F.col("bid").alias("a"), "b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; connected nodes share their root.

    In every round each node moves to the neighbour, or itself, that comes first in an order
    drawn anew, and links follow their ends. As many nodes move to few, the links shrink by a
    share each round until none are left. A round needs one minimum per node, which is combined
    before the shuffle, so no node's neighbours are ever gathered. Rounds are cut from
    their lineage; the session needs a checkpoint folder.
    """
    links = links.select("a", "b").where("a != b").checkpoint()
    places = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("root")).checkpoint()
    turn = 0
    while not links.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("draw"), F.col(c).alias("to"))
        both = links.union(links.select("b", "a"))
        moves = both.groupBy("a").agg(F.least(F.min(drawn("b")), F.min(drawn("a")))["to"].alias("to")).select(F.col("a").alias("from"), "to").checkpoint()
        ends = lambda df, c: df.join(moves.withColumnRenamed("from", c), c).drop(c).withColumnRenamed("to", c)
        links = ends(ends(links, "a"), "b").select("a", "b").where("a != b").distinct().checkpoint()
        places = places.join(moves.withColumnRenamed("from", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
        turn += 1
    return places


def linked_stores(limits: DataFrame, buyers: DataFrame) -> DataFrame:
    """Groups of stores that share phones, directly or through others, with what each owes.

    ``limits`` has one row per store; ``buyers`` are real buyers with store and phone. A store
    ``escapes_hold`` if it gets deliveries while another one of its group is held.
    """
    owed = sum((F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)") for c in ("currOutsValue", "currBouncedValue", "currCreditOutsValue")), F.lit(0).cast("decimal(28,2)"))
    stores = limits.select("bid", "deliver", owed.alias("owed")).checkpoint()
    phones = buyers.select("bid", phone_digits(F.col("phonenumber")).alias("phone")).join(stores, "bid", "left_semi")
    groups = connected(shared_phone_links(phones))
    member = stores.join(groups.withColumnRenamed("node", "bid"), "bid", "left").withColumn("root", F.coalesce("root", "bid"))
    summed = member.groupBy("root").agg(
        F.min("bid").alias("group_id"), F.count("*").alias("group_stores"), F.sum("owed").cast(TOTAL).alias("group_owed"), F.count_if(F.col("deliver") == "no").alias("held_stores")
    )
    escapes = (F.col("deliver") == "yes") & (F.col("held_stores") > 0)
    return member.join(summed, "root").select("bid", "group_id", "group_stores", "group_owed", "held_stores", "deliver", escapes.alias("escapes_hold"))


# ---- stores by name -----------------------------------------------------------------------

#: A name is cut into so many parts. Two edits touch two of them at most, so all others survive.
PARTS = 10
MOST_EDITS = 2


def plain_name(name: Column) -> Column:
    """A name in lower case without outer and repeated spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def _without_two_parts(name: Column, length: Column, in_first: Column, in_second: Column) -> Column:
    """What surrounds parts ``first`` and ``second`` of a name of ``length`` characters.

    In ``name`` these two parts are longer by ``in_first`` and ``in_second`` characters.
    """
    cut = lambda part: F.floor(part * length / PARTS).cast("int")
    piece = lambda start, end, moved: F.substr(name, F.greatest(start + moved, F.lit(0)) + 1, end - start)
    first, second = F.col("first"), F.col("second")
    pieces = piece(F.lit(0), cut(first), F.lit(0)), piece(cut(first + 1), cut(second), in_first), piece(cut(second + 1), length, in_first + in_second)
    return F.xxhash64(length, first, second, *pieces)


def _each_two_parts(names: DataFrame) -> DataFrame:
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    # a number keeps Spark from joining small partitions, which would put the many rows made here into one task
    names = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return names.withColumn("first", part).withColumn("second", part).where("first < second")


def similar_names(names: DataFrame, wanted: DataFrame) -> DataFrame:
    """``name, wanted, edits``: all pairs of ``names`` and ``wanted`` at most two edits apart.

    Both tables hold distinct names in their only column. All but two of a name's parts are also
    in any name two edits away, moved by as many places as were inserted or removed before them,
    so names meet on their length and all that surrounds two parts. Few names differ in two short
    places only, even where many end in the same words. The edits are then counted for those that
    meet.
    """
    offered = _each_two_parts(names.toDF("name")).select("name", _without_two_parts(F.col("name"), F.length("name"), F.lit(0), F.lit(0)).alias("key"))
    # what is inserted into each of the two parts (or removed, if negative)
    change, tried = F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))), _each_two_parts(wanted.toDF("wanted"))
    tried = tried.withColumn("in_first", change).withColumn("in_second", change).where(F.abs("in_first") + F.abs("in_second") <= MOST_EDITS)
    length = F.length("wanted") - F.col("in_first") - F.col("in_second")
    tried = tried.where(length > 0).select("wanted", _without_two_parts(F.col("wanted"), length, F.col("in_first"), F.col("in_second")).alias("key"))
    edits = F.levenshtein("name", "wanted", MOST_EDITS)
    # Spark takes the keys for as small as the names that they come from, and would broadcast them
    return tried.distinct().join(offered.hint("merge"), "key").select("name", "wanted", edits.alias("edits")).where("edits >= 0").distinct()


def payment_store_by_name(businesses: DataFrame, cheques: DataFrame) -> DataFrame:
    """Stores whose name is nearly that written beside payments under an id that no store has.

    ``cheques`` are fault-flagged ledger rows with their ``store_name``.
    """
    stores = businesses.select("businessid", plain_name(F.col("displayname")).alias("name")).distinct()
    open_bounce = (F.col("finalstatus") == "Bounced") & (F.col("custBounce") == 1)
    paid = cheques.groupBy("bid", "store_name").agg(F.count("*").alias("payments"), F.sum("amount").cast(TOTAL).alias("amount"), F.count_if(open_bounce).alias("open_bounces"))
    lost = paid.join(stores.select(F.col("businessid").alias("bid")).distinct(), "bid", "left_anti").withColumn("wanted", plain_name(F.col("store_name")))
    named = stores.where("name != ''")
    near = similar_names(named.select("name").distinct(), lost.where("wanted != ''").select("wanted").distinct())
    return lost.join(near, "wanted").join(named, "name").select("bid", "store_name", F.col("businessid").alias("suggested_bid"), "edits", "payments", "amount", "open_bounces")
