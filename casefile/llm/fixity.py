"""Fixity of WARC archives: Merkle trees over records find where two replicas differ.

A leaf is the SHA-256 of a record. Each level joins the hashes of ``FANOUT`` neighbours,
in order of their offsets, so a node stands for an ordered range of an archive. Many
records at one position are joined in steps too, by the first digits of their hashes. Replicas
are compared from the roots down, and only below nodes that differ.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.llm.storage import stored

FANOUT = 16


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", archives: int = 64) -> DataFrame:
    """Pages as WARC 1.1 resource records, dealt to archives by their ids.

    Returns ``archive, position, record``. Positions ascend with the offsets in an archive.
    A null url or body is empty.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    body = text(body_col).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws("\n", text(id_col), text(url_col)), 256),
                    F.lit(">\r\nWARC-Target-URI: "), text(url_col), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.select(F.pmod(F.xxhash64(text(id_col)), F.lit(archives)).alias("archive"), F.col(id_col).alias("position"),
                        F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))


def leaves(records: DataFrame) -> DataFrame:
    """``archive, position, size, hash`` of each record; a null record hashes as empty."""
    record = F.coalesce("record", F.lit(b""))
    return records.select("archive", "position", F.octet_length(record).cast("bigint").alias("size"), F.sha2(record, 256).alias("hash"))


def tree(level: DataFrame, span: int, digits: int = 0) -> list[DataFrame]:
    """Levels ``archive, node, hash`` from the leaves to one root for each archive, for
    archives whose record positions are less than ``span``. Each level is built once, from the
    written one below. Leaves are distinct and have their
    number ``n``; those of one position are first joined by up to ``digits`` digits of their hashes."""
    columns, level = ("hash", "size", "n"), level.withColumnRenamed("position", "node").withColumn("part", F.col("hash"))
    for length in range(digits, 0, -1):
        level = level.groupBy("archive", "node", F.substring("part", 1, length).alias("part")).agg(_joined(*columns))
        columns = ("part", "hash")
    levels = [stored(level.groupBy("archive", "node").agg(_joined(*columns)), "tree")]
    while span > 1:
        span = -(-span // FANOUT)
        above = levels[-1].groupBy("archive", F.floor(F.col("node") / FANOUT).alias("node"))
        levels.append(stored(above.agg(_joined("node", "hash")), "tree"))
    return levels


def _joined(*columns: str):
    """SHA-256 over the sorted rows of a node, whose number the fan-out bounds."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*columns)))), 256).alias("hash")


def audit(replica_a: DataFrame, replica_b: DataFrame) -> DataFrame:
    """The records in which two replicas (``archive, position, record``) differ.

    Returns ``archive, position, fault`` and the record hashes ``hash_a, hash_b``; the fault is
    ``changed``, or ``missing_a`` or ``missing_b`` where only the other replica has records
    there. Positions are whole numbers of zero or more; records without one are compared
    together at -1. Repeated positions are compared as sets of records with their numbers.
    Equal or empty replicas give no rows.
    """
    sides = []
    for name, records in (("a", replica_a), ("b", replica_b)):
        at = leaves(records).withColumn("position", F.coalesce(F.col("position").cast("bigint"), F.lit(-1)))
        sides.append(stored(at.groupBy("archive", "position", "size", "hash").agg(F.count("*").alias("n")), f"fixity-{name}"))
    span = max([2, *(2 + (s.agg(F.max("position")).first()[0] or 0) for s in sides)])
    most = max(s.groupBy("archive", "position").count().agg(F.max("count")).first()[0] or 0 for s in sides)
    digits = next(d for d in range(64) if most <= FANOUT ** (d + 1))
    a, b = (tree(s, span, digits) for s in sides)
    suspect = None
    for level_a, level_b in zip(reversed(a), reversed(b)):
        if suspect is not None:
            below = suspect.select("archive", F.col("node").alias("_above"))
            level_a, level_b = (x.join(below, x["archive"].eqNullSafe(below["archive"]) & (F.floor(x["node"] / FANOUT) == below["_above"]), "left_semi") for x in (level_a, level_b))
        x, y = level_a.withColumnRenamed("hash", "hash_a"), level_b.withColumnRenamed("hash", "hash_b")
        suspect = x.join(y, ["archive", "node"], "full").where(~F.col("hash_a").eqNullSafe(F.col("hash_b"))).checkpoint()
    fault = F.when(F.col("hash_a").isNull(), "missing_a").when(F.col("hash_b").isNull(), "missing_b").otherwise("changed")
    return suspect.select("archive", F.when(F.col("node") >= 0, F.col("node")).alias("position"), fault.alias("fault"), "hash_a", "hash_b")
