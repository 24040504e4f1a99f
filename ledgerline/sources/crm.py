"""Landed CRM result pages.

Each row of ``crm_pages`` is one result page of one object query: its JSON ``body`` has
``totalSize``, ``done``, ``nextRecordsUrl`` and a ``records`` array of up to 2,000 records. Pages
are parsed with declared schemas inside the JVM (``from_json``) and exploded into one row per
record occurrence; a page is a bounded unit of work, so the parse spreads over the cluster with
the page rows. Filters on ``object_name`` reach the Parquet scan before any body is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import parse_iso_text
from ledgerline.schemas import CRM_OBJECT_FIELDS, crm_columns
from ledgerline.session import new_run_dir

#: What tells the versions of a record apart.
VERSION_COLUMNS = ["is_deleted", "modified", "fetched_at", "page_id", "record_index"]
PAGE_META = "totalSize BIGINT, done BOOLEAN, nextRecordsUrl STRING"
RECORD_META = ["Id STRING", "IsDeleted BOOLEAN", "CreatedDate STRING", "LastModifiedDate STRING"]


def _page_schema(record_type: str) -> str:
    return f"{PAGE_META}, records ARRAY<{record_type}>"


def _record_struct(fields: list[str]) -> str:
    members = list(RECORD_META) + [f"`{name}` STRING" for name in fields if name != "Id"]
    return "STRUCT<" + ", ".join(m.replace(" ", ": ", 1) for m in members) + ">"


def _exploded(pages: DataFrame, record_type: str) -> DataFrame:
    parsed = pages.select(
        "page_id", "object_name", "page_number", "fetched_at",
        F.from_json("body", _page_schema(record_type)).alias("page"),
    )
    return parsed.select(
        "page_id", "object_name", "page_number", "fetched_at",
        F.col("page.totalSize").alias("total_size"), F.col("page.done").alias("done"),
        F.posexplode("page.records").alias("record_index", "record"),
    ).withColumn("record_index", F.col("record_index").cast("int"))


def record_texts(pages: DataFrame) -> DataFrame:
    """One row per record occurrence with the record's raw JSON text in ``record``."""
    return _exploded(pages, "STRING")


def page_records(pages: DataFrame) -> DataFrame:
    """All landed pages concatenated: one row per record occurrence, tagged with its page.

    A page landed twice gives its records twice; a page with no records gives none.
    """
    rows = _exploded(pages, _record_struct([]))
    return rows.select(
        "page_id", "object_name", "page_number", "fetched_at", "record_index",
        F.col("record.Id").alias("record_id"), F.col("record.IsDeleted").alias("is_deleted"),
        F.col("record.CreatedDate").alias("created_text"), F.col("record.LastModifiedDate").alias("modified_text"),
        "total_size", "done",
    )


def object_records(pages: DataFrame, obj: str) -> DataFrame:
    """Every record occurrence of one object with its staged fields and version columns.

    Columns: the object's staged columns, then ``is_deleted``, ``modified`` (parsed
    LastModifiedDate), ``fetched_at``, ``page_id`` and ``record_index``.
    """
    rows = _exploded(pages.where(F.col("object_name") == F.lit(obj)), _record_struct(CRM_OBJECT_FIELDS[obj]))
    return rows.select(
        *[F.col(f"record.`{name}`").alias(name) for name in crm_columns(obj)],
        F.col("record.IsDeleted").alias("is_deleted"), parse_iso_text(F.col("record.LastModifiedDate")).alias("modified"),
        "fetched_at", "page_id", "record_index",
    )


def records_by_object(pages: DataFrame, objects: list[str]) -> dict[str, DataFrame]:
    """``object_records`` of several objects, from one pass over the pages.

    The records are written with the staged fields of all objects, in one folder per object, below the cluster's
    shared folder. A single object is parsed from its own pages when it is read.
    """
    if len(objects) == 1:
        return {objects[0]: object_records(pages, objects[0])}
    # As maps, since names of different objects differ only by case.
    rows = _exploded(pages.where(F.col("object_name").isin(objects)), "MAP<STRING, STRING>")
    staged = sorted({name for obj in objects for name in crm_columns(obj)})
    rows = rows.select(
        "object_name", F.map_filter("record", lambda name, _: name.isin(staged)).alias("record"),
        (F.col("record")["IsDeleted"] == F.lit("true")).alias("is_deleted"),
        parse_iso_text(F.col("record")["LastModifiedDate"]).alias("modified"), "fetched_at", "page_id", "record_index")
    path = new_run_dir(pages.sparkSession, "crm_records")
    rows.write.partitionBy("object_name").parquet(path)
    written = pages.sparkSession.read.schema(rows.schema).parquet(path)
    return {obj: written.where(F.col("object_name") == F.lit(obj)).select(
        *[F.col("record")[name].alias(name) for name in crm_columns(obj)], *VERSION_COLUMNS) for obj in objects}


def live_records(pages: DataFrame, obj: str) -> DataFrame:
    """Live records of one object as its staging query selects them (IsDeleted false only)."""
    return object_records(pages, obj).where(F.col("is_deleted") == F.lit(False)).select(*crm_columns(obj))


def latest_version_key() -> Column:
    """Ordering of record versions: parsed LastModifiedDate (NULL oldest), fetched_at, page_id, index."""
    return F.struct(
        F.col("modified").alias("modified"), F.col("fetched_at").alias("fetched_at"),
        F.col("page_id").alias("page_id"), F.col("record_index").alias("record_index"),
    )


def _members(raw: Column) -> Column:
    """The members of a JSON object but ``attributes``, in order: name, own text and typed value.

    Both readings take one pass over the text, however many members there are.
    """
    texts, values = F.from_json(raw, "MAP<STRING, STRING>"), F.from_json(raw, "MAP<STRING, VARIANT>")
    both = F.zip_with(F.map_entries(texts), F.map_entries(values), lambda text, value: F.struct(
        text["key"].alias("name"), text["value"].alias("text"), value["value"].alias("value")))
    return F.filter(both, lambda member: member["name"] != F.lit("attributes"))


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def relation_text(raw: Column) -> Column:
    """A related object as staging text.

    A child list (an object with ``records``) becomes '<n> records'. A parent object becomes compact JSON without its
    ``attributes`` member, or NULL if nothing remains. Members keep their order at every depth; numbers are
    written in their shortest form.
    """
    def written(member: Column) -> Column:
        text = F.when(F.schema_of_variant(member["value"]) == F.lit("STRING"), F.to_json(member["value"])).otherwise(
            F.coalesce(F.get_json_object(member["text"], "$"), F.lit("null")))
        return F.concat(F.lit('"'), member["name"], F.lit('":'), text)

    members = _members(raw)
    lists = F.filter(members, lambda member: member["name"] == F.lit("records"))
    count = F.size(F.try_variant_get(F.get(lists, F.lit(0))["value"], "$", "ARRAY<VARIANT>"))
    return F.when(F.size(lists) > 0, F.concat(count.cast("string"), F.lit(" records"))).when(
        F.size(members) > 0, F.concat(F.lit("{"), F.array_join(F.transform(members, written), ","), F.lit("}")))


def flatten_relations(pages: DataFrame) -> DataFrame:
    """Nested relation members as staging text (see ``relation_text``).

    One row per record occurrence and member whose value is a JSON object (other than ``attributes``).
    """
    members = record_texts(pages).select(
        "page_id", "record_index", "object_name", F.get_json_object("record", "$.Id").alias("record_id"),
        F.inline(_members(F.col("record"))).alias("member", "raw", "value"))
    return members.where(_is_object(F.col("value"))).select(
        "page_id", "record_index", "object_name", "record_id", "member", relation_text(F.col("raw")).alias("value_text"))


def selected_records(pages: DataFrame, obj: str, fields: list[str]) -> DataFrame:
    """Every record occurrence of an object with fields chosen at run time, and the version columns.

    A field whose name ends in ``Date`` becomes a timestamp; related objects become text as in
    ``relation_text``; other values keep their JSON text. Absent members are NULL.
    """
    rows = record_texts(pages.where(F.col("object_name") == F.lit(obj)))
    names = dict.fromkeys([*fields, "IsDeleted", "LastModifiedDate"])
    texts, values = (F.from_json("record", ", ".join(f"`{name}` {kind}" for name in names)) for kind in ("STRING", "VARIANT"))
    rows = rows.select("page_id", "record_index", "fetched_at", texts.alias("text"), values.alias("value"))

    def staged(name: str) -> Column:
        text = F.col("text")[name]
        if name.endswith("Date"):
            return parse_iso_text(text)
        return F.when(_is_object(F.col("value")[name]), relation_text(text)).otherwise(text)

    return rows.select(
        *[staged(name).alias(name) for name in fields], (F.col("text.IsDeleted") == F.lit("true")).alias("is_deleted"),
        parse_iso_text(F.col("text.LastModifiedDate")).alias("modified"), "fetched_at", "page_id", "record_index")


def field_coverage(pages: DataFrame) -> DataFrame:
    """Per object and staged field: live occurrences, how many lack the member, how many carry null."""
    rows = record_texts(pages).select(
        "object_name", "record",
        F.from_json("record", "IsDeleted BOOLEAN").getField("IsDeleted").alias("is_deleted"),
        F.json_object_keys("record").alias("keys"),
    ).where(F.col("is_deleted") == F.lit(False))
    checks = []
    for obj, fields in CRM_OBJECT_FIELDS.items():
        for name in ["Id", *fields]:
            present = F.array_contains("keys", F.lit(name))
            checks.append(F.when(F.col("object_name") == F.lit(obj), F.struct(
                F.lit(name).alias("field"),
                (~present).alias("absent"),
                (present & F.get_json_object("record", f"$.{name}").isNull()).alias("null_value"),
            )))
    per_field = rows.select("object_name", F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("c"))
    counts = per_field.groupBy("object_name", F.col("c.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("c.absent")).alias("absent"),
        F.count_if(F.col("c.null_value")).alias("null_value"),
    )
    spark = pages.sparkSession
    # The staged fields of each object: a fixed list of at most a few dozen rows.
    fields = spark.createDataFrame(
        [(obj, name) for obj, names in CRM_OBJECT_FIELDS.items() for name in ["Id", *names]],
        "object_name STRING, field STRING",
    )
    present = pages.select("object_name").distinct()
    grid = F.broadcast(fields).join(present, "object_name")
    return grid.join(counts, ["object_name", "field"], "left").select(
        "object_name", "field",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["records", "absent", "null_value"]],
    )


# DuckDB statements of the page readers over ``crm_pages``; used by the tests.
RECORDS_SQL = """recs AS (
  SELECT p.page_id, p.object_name, p.page_number, p.fetched_at,
    json_extract(p.body, '$.totalSize')::BIGINT AS total_size, json_extract(p.body, '$.done')::BOOLEAN AS done,
    unnest(json_extract(p.body, '$.records[*]')) AS record,
    generate_subscripts(json_extract(p.body, '$.records[*]'), 1) - 1 AS record_index
  FROM crm_pages p)"""

CRM_PAGE_RECORDS_SQL = f"""WITH {RECORDS_SQL}
SELECT page_id, object_name, page_number, fetched_at, record_index::INT AS record_index,
  json_extract_string(record, '$.Id') AS record_id, json_extract(record, '$.IsDeleted')::BOOLEAN AS is_deleted,
  json_extract_string(record, '$.CreatedDate') AS created_text,
  json_extract_string(record, '$.LastModifiedDate') AS modified_text, total_size, done
FROM recs"""


def live_records_sql(obj: str) -> str:
    """DuckDB: live records of one object with its staged columns."""
    cols = ", ".join(f"json_extract_string(record, '$.{c}') AS \"{c}\"" for c in crm_columns(obj))
    return (f"WITH {RECORDS_SQL} SELECT {cols} FROM recs WHERE object_name = '{obj}' "
            f"AND json_extract(record, '$.IsDeleted')::BOOLEAN = false")
