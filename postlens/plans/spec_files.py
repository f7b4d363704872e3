"""Loading the crawls of every platform that has a mapping spec file."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.jsonvals import as_text, member
from postlens.jobs.outputs import OutputLayout
from postlens.operators.mapping import DEFAULT_AS_OF, map_records
from postlens.plans import posts as P
from postlens.plans.runs import default_output
from postlens.sinks import tables as T
from postlens.sources.tables import read_table
from postlens.specs import LIBRARY_SPECS, SPEC_FILES, MappingSpec, parse_specs

COLUMNS = [*P.POST_KEY, "crawl_id", "platform", "table_name", "id", "content", "date_posted"]


def read_specs(spark: SparkSession, folder: str, version: str = "1.0.0") -> dict[str, MappingSpec]:
    """The specs of one version in a folder, by platform.  The folder may lie in any file system that Spark reads."""
    if "://" in folder:
        texts = [row["value"] for row in spark.read.text(f"{folder}/{SPEC_FILES}", wholetext=True).collect()]
    else:
        texts = [path.read_text(encoding="utf-8", errors="replace") for path in sorted(Path(folder).glob(SPEC_FILES))]
    return {spec.platform: spec for spec in parse_specs(texts) if spec.version == version}


def ingest_from_spec_files(spark: SparkSession, base_dir: str, spec_dir: str = str(LIBRARY_SPECS), output_dir: str | None = None,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Map the crawls of every platform with a spec file in ``spec_dir`` and append their posts to the platform's table.

    Platforms without a table of their own share the table ``posts``; a column that a later spec adds to it shows when the table
    is read with ``mergeSchema``.  Posts that are there already aren't added again.  One row per mapped post.
    """
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "spec_files")
    specs = read_specs(spark, spec_dir)
    crawls = P.crawls(spark, base_dir).where(F.col("platform").isin(*specs)).checkpoint()  # to find their lines, and for the context
    posts = P.crawl_posts_from_crawls(crawls, read_table(spark, base_dir, "snapshot_lines")).checkpoint()  # parsed once for all platforms
    lexicon = read_table(spark, base_dir, "lexicon")
    result = None
    for platform, spec in specs.items():
        mapped = map_records(posts.where(F.col("platform") == F.lit(platform)), spec, lexicon=lexicon, as_of=as_of, keep_post=True)
        if spec.id_source == "id":  # an absent id, unlike a null one, gives way to post_id
            raw_id = as_text(F.coalesce(member(F.col("post"), "id"), member(F.col("post"), "post_id")))
            mapped = mapped.withColumn("id", F.concat_ws("_", F.coalesce(raw_id, F.lit("")), "crawl_id"))
        mapped = mapped.drop("post").checkpoint()
        table = T.table_name(platform)
        T.append_posts(T.flatten_for_table(mapped, platform), platform, out.post_table(table))
        content = next((F.col(c) for c in ("post_content", "description") if c in mapped.columns), F.lit(None).cast("string"))
        posted = F.col("date_posted") if "date_posted" in mapped.columns else F.lit(None).cast("timestamp")
        rows = mapped.withColumns({"table_name": F.lit(table), "content": content, "date_posted": posted}).select(COLUMNS)
        result = rows if result is None else result.unionByName(rows)
    return result if result is not None else posts.selectExpr(
        *P.POST_KEY, "crawl_id", "platform", "'' table_name", "'' id", "'' content", "timestamp(null) date_posted").limit(0)
