"""E-cards: each new complete e-card response holds three signed forms
(membership, dues deduction, political-fund deduction). The job turns every
valid session into one wide card, three named documents with download links,
and one digest per district for the district's notification.

All per-session work is column expressions over one parsed document, so a
batch of any size is a single pass; only the district digest gathers rows,
and it gathers pre-rendered text blocks of that district's new cards."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.answers import answer, option_field, question_text
from rosterflow.functions.codes import LOCAL_DISTRICT_BY_FIRST_DIGIT
from rosterflow.functions.dates import format_document_time, parse_wall_clock
from rosterflow.functions.pdf import text_pdf
from rosterflow.functions.text import escape_html, safe_file_name, strip_tags
from rosterflow.operators.ranking import least_per_key
from rosterflow.operators.sets import union_distinct
from rosterflow.session import run_folder
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.surveys import ECARD_SURVEYS, new_complete_sessions
from rosterflow.sources.tables import Tables

FLOW = "ecard"
DISTRICTS = [*LOCAL_DISTRICT_BY_FIRST_DIGIT.values()]
FORMS = ["MEMBER", "DUES", "COPE"]
EAST_CONTRACT = "Unit East eCard"

# Exact consent answers (after tag removal) that decline each form.
DECLINE_TEXT = {
    "MEMBER": "I do not wish to join at this time.",
    "DUES": "I do not authorize dues deduction.",
    "COPE": "I decline to contribute to the political fund.",
}
STATUS_WORD = {"MEMBER": "MEMBERSHIP", "DUES": "DUES", "COPE": "COPE"}

# Document titles of the three forms.
TITLES = {
    "MEMBER": "Union membership",
    "DUES": "Dues by payroll deduction",
    "COPE": "Political fund contribution",
}

# Answer paths per form. A document shows its fields in this order.
FORM_FIELDS = {
    "MEMBER": [
        ("first_name", "4/5"), ("last_name", "4/6"),
        ("work_address", "4/72"), ("work_state", "4/156"),
        ("home_address", "4/9"), ("home_city", "4/11"), ("home_state", "4/160"),
        ("home_zip", "4/13"), ("email", "4/15"),
        ("phone", "4/18"), ("timestamp", "59"), ("ip", "58"),
        ("consent", "101"), ("signature", "68"),
    ],
    "DUES": [
        ("first_name", "81/82"), ("last_name", "81/83"),
        ("work_address", "81/84"), ("work_state", "81/158"),
        ("home_address", "81/87"), ("home_city", "81/88"), ("home_state", "81/89"),
        ("home_zip", "81/90"), ("email", "81/91"),
        ("phone", "81/92"), ("timestamp", "133"), ("ip", "135"),
        ("consent", "167"), ("signature", "131"),
    ],
    "COPE": [
        ("first_name", "115/116"), ("last_name", "115/117"),
        ("home_address", "115/121"), ("home_city", "115/122"),
        ("home_state", "115/159"), ("home_zip", "115/124"),
        ("email", "115/125"), ("phone", "115/126"),
        ("occupation", "115/150"), ("timestamp", "136"), ("ip", "137"),
        ("consent", "162"), ("signature", "138"),
    ],
}
# What a document shows besides: label and column of the card.
EXTRA_FIELDS = {
    "MEMBER": {"text_messages": "member_opt_in", "session": "session_id"},
    "DUES": {"terms": "dues_intro"},
    "COPE": {"contribution": "cope_type", "amount_per_pay_period": "cope_amount"},
}
# Answers whose HTML tags are removed before use.
TAGGED = {("MEMBER", "consent"), ("DUES", "consent"), ("DUES", "signature"), ("COPE", "consent"), ("COPE", "signature")}


def _local(doc, contract):
    east = F.when(contract == EAST_CONTRACT, answer(doc, "4/168"))
    return F.coalesce(east, answer(doc, "4/170"), answer(doc, "4/80"))


def form_status(form: str, consent):
    word = STATUS_WORD[form]
    return F.when(consent.isNull(), F.lit(None).cast("string")).when(
        consent == DECLINE_TEXT[form], F.lit(f"{word} DECLINED")
    ).otherwise(F.lit(f"{word} ACCEPTED"))


def new_cards(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """One wide row per new complete e-card session (lowest response id), with
    every form field as ``<form>_<field>`` and the three statuses.

    Rows are not yet checked; see :func:`split_cards`."""
    fresh = new_complete_sessions(landed, ledger, ECARD_SURVEYS, FLOW)
    doc, contract = F.col("doc"), F.col("survey_title")
    cols = [F.col("session_id"), F.col("response_id"), F.col("survey_id"), contract.alias("contract"),
            F.col("date_submitted"), answer(doc, "4/148").alias("emp_id"), _local(doc, contract).alias("local"),
            F.coalesce(option_field(doc, "4/33", "10024", "option"), F.lit("No")).alias("member_opt_in"),
            strip_tags(question_text(doc, "81")).alias("dues_intro"),
            F.coalesce(answer(doc, "129"), F.lit("None")).alias("cope_amount"),
            F.coalesce(answer(doc, "130"), F.lit("None")).alias("cope_type")]
    for form, fields in FORM_FIELDS.items():
        for name, path in fields:
            value = answer(doc, path)
            if (form, name) in TAGGED:
                value = strip_tags(value)
            cols.append(value.alias(f"{form.lower()}_{name}"))
    flat = fresh.select(*cols)
    flat = least_per_key(flat, ["session_id"], ["response_id"])
    return flat.select(
        "*",
        *[form_status(form, F.col(f"{form.lower()}_consent")).alias(f"{form.lower()}_status") for form in FORMS],
    )


def split_cards(cards: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid cards with ``district``, rejects with ``reason``).

    The district comes from the membership form's work state; a missing
    consent, a missing work state or a state without district is a reject."""
    districts = states.select(F.col("state").alias("__state"), "district")
    joined = cards.join(districts, cards["member_work_state"] == F.col("__state"), "left").drop("__state")
    reason = (
        F.when(F.col("member_work_state").isNull(), F.lit("work_state_missing"))
        .when(F.col("district").isNull(), F.lit("work_state_unknown"))
        .when(F.col("member_consent").isNull(), F.lit("membership_consent_missing"))
        .when(F.col("dues_consent").isNull(), F.lit("dues_consent_missing"))
        .when(F.col("cope_consent").isNull(), F.lit("cope_consent_missing"))
    )
    tagged = joined.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejects = tagged.filter(F.col("reason").isNotNull()).select("session_id", "response_id", "contract", "reason")
    return valid, rejects


STATUS_COLUMNS = ["session_id", "contract", "first_name", "last_name", "emp_id", "local", "work_state", "district",
                  "member_status", "dues_status", "cope_status"]


def form_statuses(valid: DataFrame) -> DataFrame:
    return valid.select(
        "session_id", "contract", F.col("member_first_name").alias("first_name"),
        F.col("member_last_name").alias("last_name"), "emp_id", "local",
        F.col("member_work_state").alias("work_state"), "district", "member_status", "dues_status", "cope_status",
    )


def documents(valid: DataFrame) -> DataFrame:
    """Three document rows per card: ``form``, ``doc_name``, ``title``, ``markup``
    (HTML with every value escaped) and ``paragraphs`` (the same as plain text)."""
    entries = []
    for form, fields in FORM_FIELDS.items():
        p = form.lower()
        status = F.col(f"{p}_status")
        if form == "COPE":
            status = F.concat(status, F.lit("-"), F.col("cope_type"), F.lit("-"), F.col("cope_amount"))
        ts = format_document_time(parse_wall_clock(F.col(f"{p}_timestamp")))
        name = F.concat(
            safe_file_name(F.concat(F.col(f"{p}_last_name"), F.lit(" "), F.col(f"{p}_first_name"), F.lit("-"),
                                    F.lit(form), F.lit("-"), status, F.lit("-"), F.col("contract"), F.lit("-"),
                                    F.col(f"{p}_home_state"), F.lit("-"), ts)),
            F.lit(".pdf"),
        )
        shown = {"contract": "contract", "employee": "emp_id", "local": "local"} | {n: f"{p}_{n}" for n, _ in fields}
        shown |= EXTRA_FIELDS[form]
        paragraphs = [
            F.concat(F.lit(f"<p>{label.replace('_', ' ').capitalize()}: <strong>"),
                     escape_html(F.coalesce(F.col(column), F.lit(""))), F.lit("</strong></p>"))
            for label, column in shown.items()
        ]
        plain = F.array(*[F.concat(F.lit(f"{label.replace('_', ' ').capitalize()}: "), F.coalesce(F.col(column), F.lit(""))) for label, column in shown.items()])
        markup = F.concat(F.lit(f"<html><head><title>{TITLES[form]}</title></head><body><h1>{TITLES[form]}</h1>"), *paragraphs, F.lit("</body></html>"))
        entries.append(F.struct(
            F.lit(form).alias("form"), name.alias("doc_name"), F.lit(TITLES[form]).alias("title"), markup.alias("markup"),
            plain.alias("paragraphs"),
        ))
    return valid.select("session_id", F.inline(F.array(*entries)))


def document_url(base_url: str, *parts):
    """Download link of a stored document."""
    # url_encode is for form data, where a blank is "+"; in a path it is "%20".
    encoded = (F.replace(F.url_encode(part), F.lit("+"), F.lit("%20")) for part in parts)
    return F.concat_ws("/", F.lit(base_url.rstrip("/")), *encoded)


def file_name(doc_name):
    """``doc_name`` as a file's name; most stores allow 255 bytes, so a longer one ends in a digest."""
    short = F.concat(F.substring(doc_name, 1, 40), F.lit("-"), F.sha2(doc_name, 256), F.lit(".pdf"))
    return F.when(F.octet_length(doc_name) > 255, short).otherwise(doc_name)


DOCUMENT_LINKS = "session_id string, form string, doc_name string, title string, markup string, url string, sha256 string"


def store_documents(docs: DataFrame, folder: str, links: str, base_url: str | None = None,
                    render: Callable[[str, list[str]], bytes] = text_pdf) -> DataFrame:
    """Write each document to a file of its own under ``folder`` and return the table of their links.

    Tasks write files with ``render(title, paragraphs)``; a task that runs again
    replaces its files by equal ones. The links are stored at ``links`` and
    appear there only when all files are written, so every link opens. Under
    ``base_url`` (by default the folder itself) documents can be downloaded.
    Documents without a name are not stored."""
    base = base_url or (folder if "://" in folder else f"file://{folder}")
    name = file_name(F.col("doc_name"))
    rows = docs.filter("session_id IS NOT NULL AND doc_name IS NOT NULL").select(
        "session_id", "form", "doc_name", "title", "markup", document_url(base, F.col("session_id"), name).alias("url"), "paragraphs",
        F.concat_ws("/", safe_file_name("session_id"), name).alias("file"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            digests = []
            for title, paragraphs, file in zip(*(batch.column(c).to_pylist() for c in ("title", "paragraphs", "file")), strict=True):
                data, path = render(title, paragraphs), f"{root}/{file}"
                store.create_dir(path.rsplit("/", 1)[0])
                # Renamed when complete, so that no reader meets half a document.
                draft = f"{path.rsplit('/', 1)[0]}/{uuid.uuid4().hex}.draft"
                with store.open_output_stream(draft) as out:
                    out.write(data)
                store.move(draft, path)
                digests.append(sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(digests, pa.string())], [*batch.schema.names[:6], "sha256"])

    rows.mapInArrow(run, DOCUMENT_LINKS).write.parquet(links)
    return docs.sparkSession.read.schema(DOCUMENT_LINKS).parquet(links)


def attach_urls(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Write the three document URLs back onto each card."""
    wide = stored.groupBy("session_id").pivot("form", FORMS).agg(F.max("url"))
    wide = wide.select("session_id", *[F.col(f).alias(f"{f.lower()}_url") for f in FORMS])
    return valid.join(wide, "session_id", "left")


def digests(cards_with_urls: DataFrame) -> DataFrame:
    """One Markdown digest per district: ``**Total New Cards: N**``, then a
    block per card in descending session order. Every line ends with two
    spaces and a blank line (two spaces) follows the total and each card."""
    def line(label, value):
        return F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit("")), F.lit("  \n"))

    def link(form):
        p = form.lower()
        return F.concat(F.col(f"{p}_status"), F.lit(": [Download Link]("), F.coalesce(F.col(f"{p}_url"), F.lit("")), F.lit(")  \n"))

    block = F.concat(
        line("Name", F.concat_ws(" ", F.col("member_first_name"), F.col("member_last_name"))),
        line("Contract", F.col("contract")), line("Employee ID", F.col("emp_id")), line("Local", F.col("local")),
        line("Work Location", F.col("member_work_address")), line("Work State", F.col("member_work_state")),
        link("MEMBER"), link("DUES"), link("COPE"), F.lit("  \n"),
    )
    per_card = cards_with_urls.select("district", "session_id", block.alias("block"))
    grouped = per_card.groupBy("district").agg(
        F.count(F.lit(1)).alias("card_count"),
        F.sort_array(F.collect_list(F.struct("session_id", "block")), asc=False).alias("__cards"),
    )
    return grouped.select(
        "district", "card_count",
        F.transform("__cards", lambda c: c["session_id"]).alias("session_ids"),
        F.concat(
            F.lit("**Total New Cards: "), F.col("card_count").cast("string"), F.lit("**  \n  \n"),
            F.array_join(F.transform("__cards", lambda c: c["block"]), ""),
        ).alias("body"),
    )


def notifications(states: DataFrame, valid: DataFrame) -> DataFrame:
    """A send flag for every district of the union and of ``states``; only districts with cards get a subject."""
    known = states.sparkSession.createDataFrame([(d,) for d in DISTRICTS], "district string")
    districts = union_distinct(known, states.select("district"))
    counts = valid.groupBy("district").agg(F.count(F.lit(1)).alias("n"))
    out = districts.join(counts, "district", "left").select("district", F.coalesce("n", F.lit(0)).alias("card_count"))
    return out.select(
        "district", (F.col("card_count") > 0).alias("status"), "card_count",
        F.when(F.col("card_count") > 0, F.concat(F.lit("New e-cards for "), F.col("district"))).alias("subject"),
    )


def run_output(flags: DataFrame, district_digests: DataFrame) -> DataFrame:
    """The published output of a run: one JSON document per district with its
    send flag, card count, subject and digest body (NULL without cards)."""
    joined = flags.join(district_digests.select("district", "session_ids", "body"), "district", "left")
    return joined.select("district", F.to_json(
        F.struct("status", "card_count", "subject", "session_ids", "body"), {"ignoreNullFields": "false"}
    ).alias("output"))


def run_ecards(landed: DataFrame, ledger: DataFrame, states: DataFrame, folder: str, base_url: str | None = None) -> dict[str, str]:
    """The whole e-card run; returns the paths it wrote.

    Order: quarantine rejects, store documents, write the cards with URLs, the
    digests, the flags and the published run output, and last the new ledger
    version with the processed sessions, so a failure before the ledger
    repeats the run."""
    spark = landed.sparkSession
    valid, rejects = split_cards(new_cards(landed, ledger), states)
    paths = {k: f"{folder}/{k}" for k in ["cards", "rejects", "documents", "links", "cards_with_urls", "digests",
                                          "notifications", "run_output", "response_ledger"]}
    valid.write.parquet(paths["cards"])
    rejects.write.parquet(paths["rejects"])
    cards = spark.read.parquet(paths["cards"])
    stored = store_documents(documents(cards), paths["documents"], paths["links"], base_url)
    attach_urls(cards, stored).write.parquet(paths["cards_with_urls"])
    with_urls = spark.read.parquet(paths["cards_with_urls"])
    digests(with_urls).write.parquet(paths["digests"])
    notifications(states, cards).write.parquet(paths["notifications"])
    run_output(spark.read.parquet(paths["notifications"]), spark.read.parquet(paths["digests"])).write.parquet(
        paths["run_output"])
    processed = cards.select("session_id", "date_submitted", F.current_timestamp().cast("timestamp_ntz").alias("processed_at"),
                             F.lit(FLOW).alias("flow"))
    ledger.unionByName(processed).write.parquet(paths["response_ledger"])
    return paths


# Entry points over a tables folder.

def _valid(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return split_cards(new_cards(t.survey_responses, t.response_ledger), t.state_districts)[0]


def ecard_form_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Run the e-card job (rejects quarantined, ledger appended) and return
    the form statuses of the stored cards."""
    return form_statuses(spark.read.parquet(_run(spark, root)["cards"]))


def ecard_document_names(spark: SparkSession, root: str) -> DataFrame:
    return documents(_valid(spark, root)).select("session_id", "form", "doc_name")


def ecard_documents_render(spark: SparkSession, root: str) -> DataFrame:
    """Render the documents of every valid new session and store each as a file."""
    folder = run_folder(spark, "ecard_documents")
    return store_documents(documents(_valid(spark, root)), f"{folder}/documents", f"{folder}/links")


def ecard_document_store(spark: SparkSession, root: str) -> DataFrame:
    """Store documents and return each card with its three URLs."""
    folder = run_folder(spark, "ecard_store")
    valid = _valid(spark, root)
    stored = store_documents(documents(valid), f"{folder}/documents", f"{folder}/links")
    return attach_urls(valid, stored).select("session_id", "district", "member_url", "dues_url", "cope_url")


def _run(spark: SparkSession, root: str, store: str | None = None) -> dict[str, str]:
    """Run the job on sessions that the ledger of ``store`` (or the given one) lacks, and publish the new ledger last."""
    t, folder = Tables(spark, root), run_folder(spark, "ecards")
    ledger = StoredTable(spark, f"{store or folder}/ledger")
    paths = run_ecards(t.survey_responses, ledger.current(t.response_ledger), t.state_districts, folder)
    ledger.adopt(paths["response_ledger"])
    ledger.publish()
    return paths


def ecard_forms(spark: SparkSession, root: str) -> DataFrame:
    """Run the e-card job and return the wide cards with their document links."""
    return spark.read.parquet(_run(spark, root)["cards_with_urls"])


def ecard_district_digests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_run(spark, root)["digests"])


def ecard_notifications(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_run(spark, root)["notifications"])


# The valid new e-card sessions and their statuses stated as SQL over the same
# tables (DuckDB dialect), used to check the DataFrame plans.
_ANSWER = "json_extract_string(j, '$.survey_data.\"{q}\"{sub}.answer')"


def _sql_answer(spec: str) -> str:
    q, _, sub = spec.partition("/")
    return _ANSWER.format(q=q, sub=f'.subquestions."{sub}"' if sub else "")


def _sql_status(form: str, consent: str) -> str:
    word = STATUS_WORD[form]
    text = f"regexp_replace({consent}, '<[^>]+>', '', 'g')"
    return (f"CASE WHEN {consent} IS NULL THEN NULL WHEN {text} = '{DECLINE_TEXT[form]}' "
            f"THEN '{word} DECLINED' ELSE '{word} ACCEPTED' END")


VALID_CARDS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT session_id FROM response_ledger
  WHERE flow = 'ecard' AND session_id IS NOT NULL AND regexp_matches(session_id, '[^\\s]')),
r AS (
  SELECT survey_title AS contract, CAST(json_extract(response_json, '$.id') AS BIGINT) AS rid,
         json_extract_string(response_json, '$.session_id') AS session_id, response_json AS j
  FROM survey_responses
  WHERE survey_id IN ({", ".join(str(s) for s in ECARD_SURVEYS)})
    AND json_extract_string(response_json, '$.status') = 'Complete'),
fresh AS (
  SELECT * FROM r WHERE session_id IS NOT NULL AND rid IS NOT NULL
    AND session_id NOT IN (SELECT session_id FROM seen)
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY rid) = 1),
cards AS (
  SELECT session_id, contract,
    {_sql_answer("4/5")} AS first_name, {_sql_answer("4/6")} AS last_name, {_sql_answer("4/148")} AS emp_id,
    coalesce(CASE WHEN contract = '{EAST_CONTRACT}' THEN {_sql_answer("4/168")} END,
             {_sql_answer("4/170")}, {_sql_answer("4/80")}) AS local,
    {_sql_answer("4/156")} AS work_state,
    {_sql_answer("101")} AS member_consent, {_sql_answer("167")} AS dues_consent, {_sql_answer("162")} AS cope_consent
  FROM fresh)
SELECT c.session_id, c.contract, c.first_name, c.last_name, c.emp_id, c.local, c.work_state, d.district,
  {_sql_status("MEMBER", "c.member_consent")} AS member_status,
  {_sql_status("DUES", "c.dues_consent")} AS dues_status,
  {_sql_status("COPE", "c.cope_consent")} AS cope_status
FROM cards c JOIN state_districts d ON c.work_state = d.state
WHERE c.member_consent IS NOT NULL AND c.dues_consent IS NOT NULL AND c.cope_consent IS NOT NULL
"""

NOTIFICATIONS_SQL = f"""
WITH v AS ({VALID_CARDS_SQL}),
n AS (SELECT district, count(*) AS card_count FROM v GROUP BY district)
SELECT d.district, coalesce(n.card_count, 0) > 0 AS status, coalesce(n.card_count, 0) AS card_count,
  CASE WHEN coalesce(n.card_count, 0) > 0 THEN 'New e-cards for ' || d.district END AS subject
FROM (SELECT district FROM state_districts UNION SELECT unnest({DISTRICTS})) d LEFT JOIN n ON n.district = d.district
"""
