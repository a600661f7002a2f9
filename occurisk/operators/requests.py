"""Model requests beside their replies: what is still unanswered, whether
replies name the roles they were given, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurisk.functions import jsontext, text
from occurisk.operators import advice
from occurisk.operators.versions import utc_date
from occurisk.session import saved

GROUP = ["run_id", "group_key"]
PROMPT_ROLE = "job_role: "


def unanswered(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per run and group without any usable reply text: the newest valid
    request, NULL if there is none, the attempts so far and the last status.

    Both tables are reduced to one row per run and group and then grouped
    together, so that a NULL group matches NULL."""
    asked = jsontext.with_json(requests, "request", "messages array<string>", "_parsed")
    valid = F.when(F.col("_parsed_valid"), F.struct("built_at", "request_id"))
    asked = asked.groupBy(*GROUP).agg(F.max_by(F.struct("request_id", "request"), valid).alias("newest"), F.max(valid).alias("found"))
    asked = asked.select(*GROUP, F.when(F.col("found").isNotNull(), F.col("newest")).alias("newest"), F.lit(True).alias("asked"))
    tried = jsontext.with_response(replies).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by(F.struct("status_code"), F.struct("requested_at", "reply_id")).alias("last"),
        F.count("response_text").alias("texts"))
    both = asked.unionByName(tried, allowMissingColumns=True).groupBy(*GROUP).agg(
        F.max("asked").alias("asked"), F.first("newest", ignorenulls=True).alias("newest"), F.coalesce(F.max("attempts"), F.lit(0)).alias("attempts"),
        F.first("last", ignorenulls=True).alias("last"), F.coalesce(F.max("texts"), F.lit(0)).alias("texts"))
    return both.filter("asked and texts = 0").select(*GROUP, "newest.request_id", "newest.request", "attempts", F.col("last.status_code").alias("last_status"))


def prompt_roles(requests: DataFrame) -> DataFrame:
    """(run_id, group_key, role) for each data line of each request's prompt."""
    asked = jsontext.with_json(requests, "request", "messages array<struct<content:variant>>", "_parsed")
    lines = F.split(jsontext.string_of(F.get("_parsed.messages", F.lit(0))["content"]), "\n")
    rows = asked.select(*GROUP, F.explode(F.filter(lines, lambda x: x.startswith(PROMPT_ROLE))).alias("line"))
    return rows.select(*GROUP, text.role_key(F.substring_index(F.substring("line", len(PROMPT_ROLE) + 1, 1 << 30), " ; ", 1)).alias("role"))


def role_coverage(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Per stored advice document, how many distinct roles its prompts gave and
    how many of them its items name."""
    stored = saved(stored, "stored-advice")
    docs = stored.select(F.struct(*GROUP).alias(advice.DOC_ID), F.col("recommendations").alias("text"))
    named = advice.item_rows(docs).select(f"{advice.DOC_ID}.*", text.role_key("job").alias("role"), F.lit("named").alias("kind"))
    given = prompt_roles(requests).withColumn("kind", F.lit("given"))
    every = stored.select(*GROUP, F.lit(None).cast("string").alias("role"), F.lit("stored").alias("kind"))
    has = lambda kind: F.max(F.col("kind") == kind).alias(kind)
    roles = given.union(named).union(every).groupBy(*GROUP, "role").agg(has("given"), has("named"), has("stored"))
    given = F.col("given") & (F.col("role") != "")  # a filter on roles would compute each of them twice
    counts = roles.groupBy(*GROUP).agg(F.count_if(given).alias("roles_given"), F.count_if(given & F.col("named")).alias("roles_named"),
                                       F.max("stored").alias("stored"))
    return counts.filter("stored").select(*GROUP, "roles_given", "roles_named", F.try_divide("roles_named", "roles_given").alias("coverage"))


def model_usage(replies: DataFrame) -> DataFrame:
    """Per UTC day and model: attempts, tokens and replies cut off at the token limit."""
    total = lambda c: F.coalesce(F.sum(jsontext.integer_of(F.col(f"response.usage.{c}"))), F.lit(0)).alias(c)
    return jsontext.with_response(replies).groupBy(utc_date("requested_at").alias("requested_on"), "model").agg(
        F.count(F.lit(1)).alias("attempts"), total("input_tokens"), total("output_tokens"),
        F.count_if(jsontext.string_of(F.col("response.stop_reason")) == "max_tokens").alias("cut_off"))


def role_decisions(curated: DataFrame, files: DataFrame) -> DataFrame:
    """Per curated role: rows, mean risk and salary, and for each section the
    advice of the newest current file that has an item for the role."""
    figures = curated.groupBy(text.role_key("job_role").alias("role")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("automation_risk_pct").alias("mean_risk_pct"), F.avg("avg_salary_usd").alias("mean_salary_usd"))
    current = files.join(advice.latest_files(files).select("path", "file_id"), ["path", "file_id"], "left_semi")
    docs = jsontext.with_advice_text(current.select(F.struct("written_at", "file_id").alias(advice.DOC_ID), "content"))
    items = advice.item_rows(docs).select(
        text.role_key("job").alias("role"), "section_no", "advice",
        F.struct(f"{advice.DOC_ID}.written_at", f"{advice.DOC_ID}.file_id", (-F.col("item_no")).alias("place")).alias("age"))
    newest = items.groupBy("role").agg(*[
        F.max_by("advice", F.when(F.col("section_no") == no, F.col("age"))).alias(name)
        for no, name in ((1, "people_advice"), (2, "company_advice"), (3, "keep_advice"))],
        *[F.count_if(F.col("section_no") == no).alias(f"n{no}") for no in (1, 2, 3)])
    advised = newest.select("role", *[F.when(F.col(f"n{no}") > 0, F.col(name)).alias(name)
                                      for no, name in ((1, "people_advice"), (2, "company_advice"), (3, "keep_advice"))])
    return figures.filter("role != ''").join(advised, "role", "left")
