"""HTML candidate reports: all matches and newest matches per profile.

Rows are rendered to HTML on the executors. Each (profile, table) is one
output partition; rows are sorted by position inside it and framed by a
header and footer row, so every report file is written in order by one task
without gathering its rows into a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def html_escape(c: Column) -> Column:
    out = F.replace(c.cast("string"), F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return F.coalesce(out, F.lit(""))


def _cell(c: Column, is_link: bool) -> Column:
    text = html_escape(c)
    if is_link:
        text = F.when(c.isNotNull(), F.concat(F.lit('<a href="'), text, F.lit('" target="_blank">'), text, F.lit("</a>"))).otherwise(
            F.lit("")
        )
    return F.concat(F.lit("<td>"), text, F.lit("</td>"))


def render_rows(matches: DataFrame, columns: list[str], link_col: str = "link") -> DataFrame:
    """(position, html) per match row."""
    cells = [_cell(F.col(c), c == link_col) for c in columns]
    return matches.select("position", F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("html"))


def write_reports(tables: list[tuple[str, str, DataFrame, list[str]]], out_dir: str) -> DataFrame:
    """Write each (profile, kind, rows, columns) as one HTML table file.

    Files land under ``out_dir/profile=.../kind=.../``, replacing those
    tables' previous files. Returns (profile, kind, rows).
    """
    parts = None
    counts = None
    for profile, kind, rows, columns in tables:
        body = render_rows(rows, columns)
        head = "<tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"
        frame = rows.sparkSession.createDataFrame(
            [(-1, f'<table border="1" class="dataframe">\n<thead>{head}</thead>\n<tbody>'), (2**31 - 1, "</tbody>\n</table>")],
            "position int, html string",
        )
        t = body.unionByName(frame).select(F.lit(profile).alias("profile"), F.lit(kind).alias("kind"), "position", "html")
        c = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(profile).alias("profile"), F.lit(kind).alias("kind"), "rows")
        parts = t if parts is None else parts.unionByName(t)
        counts = c if counts is None else counts.unionByName(c)
    (
        parts.repartition("profile", "kind")
        .sortWithinPartitions("profile", "kind", "position")
        .select("profile", "kind", "html")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("profile", "kind")
        .text(out_dir)
    )
    return counts
