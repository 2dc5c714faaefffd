"""Method submissions: assemble decoded multipart parts, validate the file
list, triage and assign submission ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.config import (DEFAULT_SUBMISSION_TYPE, MAX_FILE_BYTES, MAX_FILES, SUBMISSION_TYPES,
                             TYPES_WITH_FILES, Settings)
from formsift.functions import pdf_name
from formsift.functions.rules import first_match
from formsift.operators.screening import method_ok, submit_contact, submit_honeypot, token_given, verify_challenges
from formsift.functions.text import too_large

# Text fields of the submission form, in form order; ``turnstile`` is the
# challenge token.
TEXT_FIELDS = ("type", "name", "email", "affiliation", "company", "method_name", "source",
               "description", "base_method", "difference", "context", "rel_paper", "ref_method",
               "citation", "doi", "links", "agree", "ccby")
FILE_STRUCT = "array<struct<pos:int,name:string,mime:string,size:bigint>>"


def tokens_given(parts: DataFrame) -> DataFrame:
    """(request_id, token_given) of every request with a challenge token part: whether
    the first one has text. Only that is aggregated, not the tokens."""
    tokens = parts.filter(F.col("size").isNull() & (F.col("field") == "turnstile"))
    return tokens.groupBy("request_id").agg(F.min_by(token_given("value"), F.col("pos")).alias("token_given"))


def assemble_parts(parts: DataFrame) -> DataFrame:
    """One row per request_id of the parts table: the lowest-pos text value of
    each field and the ordered file list. Only metadata columns are read; file
    bytes stay in storage. Repeated deliveries of a part are exact copies, so
    they cannot change a lowest-pos value and are removed from the file list."""
    is_text = F.col("size").isNull()
    firsts = [F.min_by("value", F.when(is_text & (F.col("field") == f), F.col("pos"))).alias(f)
              for f in TEXT_FIELDS]
    token = F.min_by("value", F.when(is_text & (F.col("field") == "turnstile"), F.col("pos")))
    file_row = F.when((F.col("field") == "files") & F.col("size").isNotNull(),
                      F.struct("pos", F.col("file_name").alias("name"), "mime", "size"))
    files = F.array_sort(F.array_distinct(F.collect_list(file_row)))
    return (parts.select("request_id", "pos", "field", "value", "file_name", "mime", "size")
            .groupBy("request_id").agg(*firsts, token.alias("challenge_token"), files.alias("files")))


def assemble_submissions(requests: DataFrame, parts: DataFrame) -> DataFrame:
    """One typed row per submission request. Malformed requests keep no
    fields and no files; a missing or empty type becomes ``method``."""
    df = requests.join(assemble_parts(parts), "request_id", "left")
    m = F.col("malformed")
    cols = []
    for f in TEXT_FIELDS + ("challenge_token",):
        c = F.col(f)
        if f == "type":
            c = F.when(c.isNull() | (c == ""), F.lit(DEFAULT_SUBMISSION_TYPE)).otherwise(c)
        cols.append(F.when(~m, c).alias(f))
    files = F.when(~m, F.coalesce(F.col("files"), F.array().cast(FILE_STRUCT))) \
             .otherwise(F.array().cast(FILE_STRUCT))
    keep = [c for c in requests.columns]
    return df.select(*keep, *cols, files.alias("files"))


def file_allowed(f: Column) -> Column:
    """Images, PDFs by MIME type, or any file named *.pdf (bytes are never inspected)."""
    mime = F.coalesce(f["mime"], F.lit(""))
    return mime.startswith("image/") | (mime == "application/pdf") | pdf_name(f["name"])


def with_file_verdict(df: DataFrame) -> DataFrame:
    """Add ``files_sent``, ``nonempty``, ``file_reason``, ``bad_pos`` and
    ``bad_name`` from the row's own file list; no shuffle."""
    files = F.col("files")
    nonempty = F.filter(files, lambda f: f["size"] > 0)
    bad = F.try_element_at(F.filter(nonempty, lambda f: (f["size"] > MAX_FILE_BYTES) | ~file_allowed(f)),
                           F.lit(1))
    sent = F.size(files)
    reason = (F.when(sent > MAX_FILES, F.lit("too_many_files"))
              .when(bad["size"] > MAX_FILE_BYTES, F.lit("file_too_large"))
              .when(bad.isNotNull(), F.lit("file_type")))
    many = sent > MAX_FILES
    return (df.withColumn("files_sent", sent.cast("int"))
              .withColumn("nonempty", F.size(nonempty).cast("int"))
              .withColumn("file_reason", reason)
              .withColumn("bad_pos", F.when(~many, bad["pos"]))
              .withColumn("bad_name", F.when(~many, bad["name"])))


def validate_attachments(assembled: DataFrame) -> DataFrame:
    """File verdict of every decodable method or variation submission."""
    return (with_file_verdict(assembled.filter(~F.col("malformed") & F.col("type").isin(*TYPES_WITH_FILES)))
            .select("request_id", "files_sent", "nonempty", "file_reason", "bad_pos", "bad_name"))


def triage_submissions(assembled: DataFrame, verdicts: DataFrame, settings: Settings) -> DataFrame:
    """Add ``reason``, ``status`` and ``bad_pos``: the first failing rule in
    the handler's order (the challenge is checked before the contact), or
    ``ready`` with null status."""
    df = submit_contact(verify_challenges(assembled, verdicts, settings))
    df = with_file_verdict(df)
    with_files = F.col("type").isin(*TYPES_WITH_FILES)
    fr = F.coalesce(F.col("file_reason"), F.lit(""))
    rules = [
        (~method_ok("submit"), "method_not_allowed", 405),
        (too_large(F.col("content_length")), "request_too_large", 413),
        (F.col("malformed"), "malformed", 400),
        (submit_honeypot(F.col("company")), "honeypot", 200),
        (~F.col("challenge_ok"), "challenge_failed", 400),
        (~F.col("contact_ok"), "invalid_contact", 400),
        (~F.coalesce(F.col("type").isin(*SUBMISSION_TYPES), F.lit(False)), "unknown_type", 400),
        (F.lit(bool(settings.missing_mail_settings())), "not_configured", 503),
        (with_files & (fr == "too_many_files"), "too_many_files", 400),
        (with_files & (F.col("nonempty") > 0) & F.lit(not settings.storage), "storage_not_configured", 503),
        (with_files & (fr == "file_too_large"), "file_too_large", 400),
        (with_files & (fr == "file_type"), "file_type", 400),
    ]
    reason, status = first_match(rules, "ready")
    file_stage = F.col("reason").isin("file_too_large", "file_type")
    return (df.withColumn("reason", reason).withColumn("status", status)
              .withColumn("bad_pos", F.when(file_stage, F.col("bad_pos")))
              .withColumn("bad_name", F.when(file_stage, F.col("bad_name"))))


# Reasons of requests that passed the configuration gate and so have an id
# (ready requests may already be settled as pending, accepted or notify_failed).
ID_REASONS = ("ready", "pending", "accepted", "notify_failed", "too_many_files", "storage_not_configured",
              "file_too_large", "file_type")


ID_DIGITS = 8
NUMBER_BITS = 20  # a group of ids holds about a million
ISSUED_COLUMNS = "day string, id_group int, issued bigint"


def _id_place(digits: int) -> tuple[Column, Column]:
    """The day and the group of ids that a request's id is taken from. Groups
    spread the requests of a day by hash, so that a busy day is no single task."""
    bits = max(4 * digits - NUMBER_BITS, 0)
    group = F.shiftrightunsigned(F.xxhash64("request_id"), 64 - bits) if bits else F.lit(0)
    return F.date_format("received_at", "yyyy-MM-dd"), group.cast("int")


def issued_counts(submissions: DataFrame, digits: int = ID_DIGITS) -> DataFrame:
    """How many ids ``submissions`` took from each day's groups, for later batches
    of ``assign_ids``."""
    day, group = _id_place(digits)
    return (submissions.filter(F.col("submission_id").isNotNull())
            .groupBy(day.alias("day"), group.alias("id_group")).agg(F.count(F.lit(1)).alias("issued")))


def assign_ids(triaged: DataFrame, issued: DataFrame | None = None, digits: int = ID_DIGITS) -> DataFrame:
    """Add ``submission_id`` ('YYYY-MM-DD-' + hex digits) to rows past the
    configuration gate. No two rows get the same id.

    Ids are not drawn but counted: each day's ids fall into groups, a request takes
    the next number of its group, and a one-to-one scrambling of the numbers keeps
    neighbours apart. Request ids grow with arrival, so rows that arrive later don't
    change the ids of those before them. ``issued`` says how many numbers earlier
    batches took. The job fails rather than use an id twice when a group is used up,
    which takes nearly as many requests a day as there are ids."""
    bits = min(4 * digits, NUMBER_BITS)
    gated = F.col("reason").isin(*ID_REASONS)
    day, group = _id_place(digits)
    df = triaged.withColumn("id_day", day).withColumn("id_group", group)
    number = F.row_number().over(Window.partitionBy(gated, "id_day", "id_group").orderBy("request_id")) - 1
    df = df.withColumn("id_number", number.cast("long"))
    if issued is not None:
        before = issued.groupBy(F.col("day").alias("id_day"), "id_group").agg(F.sum("issued").alias("id_before"))
        df = (df.join(before, ["id_day", "id_group"], "left")
              .withColumn("id_number", F.col("id_number") + F.coalesce("id_before", F.lit(0))).drop("id_before"))
    free = F.when(F.col("id_number") < 1 << bits, F.col("id_number")).otherwise(
        F.raise_error(F.concat(F.lit("no submission ids left on "), F.col("id_day"))).cast("long"))
    scrambled = (free * 0x9E375 + F.pmod(F.xxhash64("id_day", "id_group"), F.lit(1 << bits))).bitwiseAND(F.lit((1 << bits) - 1))
    code = F.shiftleft(F.col("id_group").cast("long"), bits) + scrambled
    full = F.concat("id_day", F.lit("-"), F.lpad(F.lower(F.hex(code)), digits, "0"))
    return df.withColumn("submission_id", F.when(gated, full)).drop("id_day", "id_group", "id_number")
