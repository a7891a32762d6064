"""Standard queries over a data folder holding the job's four tables.

Each function takes a session and the folder (``comment_requests.parquet``,
``pull_subjects.parquet``, ``lookup_responses.parquet`` and
``posted_comments.parquet``) and returns a DataFrame. Queries that run the
comment job write into a fresh folder under the session's checkpoint
directory and return what they wrote, read back.

Next to the queries stand SQL statements (DuckDB dialect, over views named
after the tables) that state the same results without Spark; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.functions import keys as key_functions
from commentflow.operators.body import apply_comment_body as apply_comment_body_op
from commentflow.operators.lookups import (
    annotate_from_saved_lookups as annotate_from_saved_lookups_op,
)
from commentflow.operators.lookups import (
    conflicting_saved_lookups as conflicting_saved_lookups_op,
)
from commentflow.operators.lookups import (
    decode_lookup_responses as decode_lookup_responses_op,
)
from commentflow.operators.lookups import (
    lookup_subject_agreement as lookup_subject_agreement_op,
)
from commentflow.operators.reports import (
    approx_commented_subject_count as approx_commented_subject_count_op,
)
from commentflow.operators.reports import busiest_targets as busiest_targets_op
from commentflow.operators.reports import comment_receipts as comment_receipts_op
from commentflow.operators.reports import (
    comment_history_per_subject as comment_history_per_subject_op,
)
from commentflow.operators.reports import (
    commented_subject_count as commented_subject_count_op,
)
from commentflow.operators.reports import comments_per_subject as comments_per_subject_op
from commentflow.operators.reports import outcome_error_counts as outcome_error_counts_op
from commentflow.operators.reports import (
    repository_outcome_counts as repository_outcome_counts_op,
)
from commentflow.operators.reports import (
    request_receipt_or_reason as request_receipt_or_reason_op,
)
from commentflow.operators.reports import (
    unresolved_subject_keys as unresolved_subject_keys_op,
)
from commentflow.operators.resolve import resolve_subjects as resolve_subjects_op
from commentflow.operators.resolve import subject_key_conflicts as subject_key_conflicts_op
from commentflow.operators.resolve import suggest_missed_subjects as suggest_missed_subjects_op
from commentflow.operators.validate import repeated_request_rows as repeated_request_rows_op
from commentflow.operators.validate import valid_requests as valid_requests_op
from commentflow.operators.validate import validate_requests as validate_requests_op
from commentflow.plans.annotate import annotate
from commentflow.plans.build_subjects import build_subjects, read_built_subjects
from commentflow.plans.comment_job import CommentRun, run_comment_job
from commentflow.plans.daily_digests import DigestJob
from commentflow.plans.intake import QuarantineJob
from commentflow.plans.standing_comments import StandingCommentJob
from commentflow.session import new_work_dir
from commentflow.sources.tables import (
    read_lookup_responses,
    read_posted_comments,
    read_subjects,
    table_path,
)
from commentflow.sources.tables import read_requests as read_requests_source

# The text the comment action posts when no body is given.
LAUNCHER_BODY = "Some Comment"


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests_source(spark, table_path(data_dir, "comment_requests"))


def subjects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subjects(spark, table_path(data_dir, "pull_subjects"))


def responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lookup_responses(spark, table_path(data_dir, "lookup_responses"))


def posted_comments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posted_comments(spark, table_path(data_dir, "posted_comments"))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated requests as a lazy plan, without writing anything."""
    return annotate(requests_table(spark, data_dir), subjects_table(spark, data_dir))


def comment_run(
    spark: SparkSession, data_dir: str, name: str, body: str | None = None
) -> CommentRun:
    """Run the whole comment job once into a fresh store."""
    return run_comment_job(
        requests_table(spark, data_dir),
        subjects_table(spark, data_dir),
        new_work_dir(spark, name),
        body=body,
    )


# ---------------------------------------------------------------------------
# Stated SQL. Key parsing follows the same rules as the Spark functions:
# pieces of str_split are 1-based, parseInt is spelled out with regexes.

SPLIT_AND_PARSE_SQL = r"""
WITH parsed AS (
  SELECT request_id, requested_at, repository, ref, body,
         CASE WHEN repository <> '' THEN str_split(repository, '/')[1] END AS owner,
         CASE WHEN repository <> '' THEN str_split(repository, '/')[2] END AS repo,
         regexp_replace(CASE WHEN ref <> '' THEN str_split(ref, '/')[3] END,
                        '^[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]+', '') AS piece
  FROM comment_requests
)
SELECT request_id, requested_at, repository, ref, body, owner, repo,
  CASE WHEN regexp_matches(piece, '^[+-]?0[xX]') THEN
         CASE WHEN length(regexp_extract(piece, '^[+-]?0[xX]0*([0-9a-fA-F]+)', 1)) BETWEEN 1 AND 8
              THEN try_cast((CASE WHEN piece LIKE '-%' THEN -1 ELSE 1 END)
                   * CAST('0x' || regexp_extract(piece, '^[+-]?0[xX]0*([0-9a-fA-F]+)', 1) AS BIGINT)
                   AS INTEGER)
         END
       ELSE try_cast(regexp_extract(piece, '^[+-]?[0-9]+', 0) AS INTEGER)
  END AS pull_number
FROM parsed
"""

VALIDATED_SQL = f"""
SELECT request_id, requested_at, repository, ref, body, owner, repo, pull_number,
  CASE WHEN repository IS NULL OR repository = '' THEN 'missing_repository'
       WHEN ref IS NULL OR ref = '' THEN 'missing_ref'
       WHEN repo IS NULL THEN 'invalid_repository'
       WHEN pull_number IS NULL THEN 'invalid_pull_number' END AS error_code
FROM ({SPLIT_AND_PARSE_SQL}) numbered
"""

RESOLVED_SQL = f"""
SELECT v.request_id, v.requested_at, v.repository, v.ref, v.body,
       v.owner, v.repo, v.pull_number, s.subject_id,
       COALESCE(v.error_code,
                CASE WHEN s.subject_id IS NULL THEN 'subject_not_found' END) AS error_code
FROM ({VALIDATED_SQL}) v
LEFT JOIN pull_subjects s
  ON s.owner = v.owner AND s.repo = v.repo AND s.pull_number = v.pull_number
"""


def _outcomes_sql(body: str) -> str:
    return f"""
SELECT request_id, requested_at, repository, ref, {body} AS body,
       owner, repo, pull_number, subject_id,
       COALESCE(error_code, CASE WHEN {body} IS NULL THEN 'missing_body' END) AS error_code
FROM ({RESOLVED_SQL}) resolved
"""


OUTCOMES_SQL = _outcomes_sql("body")
FIXED_BODY_OUTCOMES_SQL = _outcomes_sql("'Some Comment'")

SPLIT_REPOSITORY_SQL = f"""
SELECT request_id, repository, owner, repo FROM ({SPLIT_AND_PARSE_SQL}) p
"""

PARSE_PULL_NUMBER_SQL = f"""
SELECT request_id, ref, pull_number FROM ({SPLIT_AND_PARSE_SQL}) p
"""

DECODED_RESPONSES_SQL = """
SELECT request_id,
       CASE WHEN json_valid(response)
            THEN json_extract_string(response, '$.repository.pullRequest.id') END AS subject_id
FROM lookup_responses
"""

VALID_REQUESTS_SQL = f"""
SELECT request_id, requested_at, repository, ref, body, owner, repo, pull_number
FROM ({VALIDATED_SQL}) v WHERE error_code IS NULL
"""

QUARANTINED_REQUESTS_SQL = f"""
SELECT request_id, requested_at, repository, ref, body, error_code
FROM ({VALIDATED_SQL}) v WHERE error_code IS NOT NULL
"""

COMMENT_BODY_SQL = """
SELECT request_id, body, CASE WHEN body IS NULL THEN 'missing_body' END AS error_code
FROM comment_requests
"""

SUBJECT_KEY_CONFLICTS_SQL = """
SELECT owner, repo, pull_number, count(*) AS n_rows
FROM pull_subjects
GROUP BY owner, repo, pull_number
HAVING count(*) > 1 OR count(*) FILTER (WHERE subject_id IS NULL) > 0
"""

COMMENT_RECEIPTS_SQL = """
SELECT request_id,
       {'commentEdge': {'node': {'createdAt': created_at, 'body': body}},
        'subject': {'id': subject_id}} AS receipt
FROM posted_comments
"""

APPENDED_COMMENTS_SQL = f"""
SELECT request_id, subject_id, body, requested_at AS created_at
FROM ({OUTCOMES_SQL}) o WHERE error_code IS NULL
"""

FAILED_REQUESTS_SQL = f"""
SELECT request_id, repository, ref, error_code
FROM ({OUTCOMES_SQL}) o WHERE error_code IS NOT NULL
"""

RECEIPT_OR_REASON_SQL = f"""
SELECT request_id, requested_at,
       CASE WHEN error_code IS NULL THEN
         {{'commentEdge': {{'node': {{'createdAt': requested_at, 'body': body}}}},
          'subject': {{'id': subject_id}}}} END AS receipt,
       error_code
FROM ({OUTCOMES_SQL}) o
"""

OUTCOME_ERROR_COUNTS_SQL = f"""
SELECT error_code, count(*) AS n_requests FROM ({OUTCOMES_SQL}) o GROUP BY error_code
"""

COMMENTED_SUBJECT_COUNT_SQL = f"""
SELECT count(DISTINCT subject_id) AS n_subjects
FROM ({OUTCOMES_SQL}) o WHERE error_code IS NULL
"""

COMMENTS_PER_SUBJECT_SQL = f"""
SELECT subject_id, count(*) AS n_comments
FROM ({OUTCOMES_SQL}) o WHERE error_code IS NULL GROUP BY subject_id
"""

UNRESOLVED_SUBJECT_KEYS_SQL = f"""
SELECT owner, repo, pull_number, count(*) AS n_requests
FROM ({OUTCOMES_SQL}) o WHERE error_code = 'subject_not_found'
GROUP BY owner, repo, pull_number
"""

REPOSITORY_OUTCOME_COUNTS_SQL = f"""
SELECT repository, count(*) AS n_requests,
       count(*) FILTER (WHERE error_code IS NULL) AS n_comments,
       count(*) FILTER (WHERE error_code IS NOT NULL) AS n_failed
FROM ({OUTCOMES_SQL}) o GROUP BY repository
"""

LOOKUP_SUBJECT_AGREEMENT_SQL = f"""
WITH saved AS (
  SELECT DISTINCT request_id, subject_id AS lookup_id
  FROM ({DECODED_RESPONSES_SQL}) d WHERE subject_id IS NOT NULL
), resolved AS (
  SELECT request_id, max(subject_id) AS resolved_id
  FROM ({OUTCOMES_SQL}) o GROUP BY request_id
)
SELECT s.request_id, s.lookup_id, r.resolved_id,
       COALESCE(s.lookup_id = r.resolved_id, false) AS agrees
FROM saved s JOIN resolved r ON r.request_id = s.request_id
"""

SAVED_LOOKUP_OUTCOMES_SQL = f"""
WITH saved AS (
  SELECT request_id, min(subject_id) AS subject_id
  FROM ({DECODED_RESPONSES_SQL}) d WHERE subject_id IS NOT NULL GROUP BY request_id
)
SELECT v.request_id, v.requested_at, v.repository, v.ref, v.body,
       v.owner, v.repo, v.pull_number,
       CASE WHEN v.error_code IS NULL THEN s.subject_id END AS subject_id,
       COALESCE(v.error_code,
                CASE WHEN s.subject_id IS NULL THEN 'subject_not_found' END,
                CASE WHEN v.body IS NULL THEN 'missing_body' END) AS error_code
FROM ({VALIDATED_SQL}) v LEFT JOIN saved s ON s.request_id = v.request_id
"""

BUILT_SUBJECTS_SQL = f"""
SELECT v.owner, v.repo, v.pull_number, min(d.subject_id) AS subject_id
FROM ({VALIDATED_SQL}) v JOIN ({DECODED_RESPONSES_SQL}) d ON d.request_id = v.request_id
WHERE v.error_code IS NULL AND d.subject_id IS NOT NULL
GROUP BY v.owner, v.repo, v.pull_number
HAVING count(DISTINCT d.subject_id) = 1
"""


def _folded_sql(name: str) -> str:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({name}, ' ' || chr(9) || chr(13) || chr(10)), '{upper}', '{lower}')"


SUGGESTED_SUBJECTS_SQL = f"""
SELECT m.owner, m.repo, m.pull_number, s.subject_id,
       s.owner AS known_owner, s.repo AS known_repo, m.n_requests
FROM ({UNRESOLVED_SUBJECT_KEYS_SQL}) m JOIN pull_subjects s
  ON s.pull_number = m.pull_number
 AND {_folded_sql("s.owner")} = {_folded_sql("m.owner")}
 AND {_folded_sql("s.repo")} = {_folded_sql("m.repo")}
"""

STANDING_COMMENTS_SQL = f"""
WITH own AS (
  SELECT request_id, subject_id, body, created_at, true AS former FROM posted_comments
  UNION ALL
  SELECT request_id, subject_id, body, created_at, false FROM ({APPENDED_COMMENTS_SQL}) a
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY created_at DESC, request_id DESC, body DESC) AS n,
         row_number() OVER (PARTITION BY subject_id, former
                            ORDER BY created_at DESC, request_id DESC, body DESC) AS n_side
  FROM own
), stood AS (SELECT subject_id, body FROM ranked WHERE former AND n_side = 1),
first AS (SELECT subject_id, min(created_at) AS created_at FROM own GROUP BY subject_id)
SELECT r.subject_id, r.request_id, r.body, f.created_at, r.created_at AS updated_at,
       CASE WHEN s.subject_id IS NULL THEN 'created' WHEN s.body = r.body THEN 'unchanged' ELSE 'edited' END AS change
FROM ranked r JOIN first f ON f.subject_id = r.subject_id LEFT JOIN stood s ON s.subject_id = r.subject_id
WHERE r.n = 1
"""

DAILY_DIGESTS_SQL = f"""
WITH texts AS (
  SELECT subject_id, CAST(requested_at AS DATE) AS day, body, count(*) AS n,
         min({{'at': requested_at, 'id': request_id}}) AS first
  FROM ({OUTCOMES_SQL}) o WHERE error_code IS NULL
  GROUP BY subject_id, CAST(requested_at AS DATE), body
)
SELECT subject_id, day, string_agg(body, chr(10) || chr(10) ORDER BY first) AS body,
       count(*) AS n_texts, CAST(sum(n) AS BIGINT) AS n_requests
FROM texts GROUP BY subject_id, day
"""

REPEATED_REQUEST_ROWS_SQL = """
SELECT request_id, count(*) AS n_rows
FROM comment_requests GROUP BY request_id HAVING count(*) > 1
"""

CONFLICTING_SAVED_LOOKUPS_SQL = f"""
SELECT request_id, count(DISTINCT subject_id) AS n_ids,
       count(*) FILTER (WHERE subject_id IS NULL) AS n_without_id,
       count(*) AS n_responses
FROM ({DECODED_RESPONSES_SQL}) d
GROUP BY request_id
HAVING count(DISTINCT subject_id) > 1
    OR (count(DISTINCT subject_id) = 1 AND count(*) FILTER (WHERE subject_id IS NULL) > 0)
"""

BUSIEST_TARGETS_SQL = f"""
SELECT owner, repo, pull_number, n_requests,
       n_requests / (SELECT count(*) FROM comment_requests) AS share
FROM (SELECT owner, repo, pull_number, count(*) AS n_requests
      FROM ({OUTCOMES_SQL}) o
      WHERE owner IS NOT NULL AND repo IS NOT NULL AND pull_number IS NOT NULL
      GROUP BY owner, repo, pull_number) c
ORDER BY n_requests DESC, owner, repo, pull_number
LIMIT 20
"""

COMMENT_HISTORY_PER_SUBJECT_SQL = f"""
SELECT subject_id, count(*) AS n_comments,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (SELECT request_id, subject_id, body, created_at FROM posted_comments
      UNION ALL
      SELECT request_id, subject_id, body, requested_at AS created_at
      FROM ({OUTCOMES_SQL}) o WHERE error_code IS NULL) c
GROUP BY subject_id
"""

STORED_REQUESTS_SQL = """
SELECT request_id, requested_at, repository, ref, body FROM comment_requests
"""

# ---------------------------------------------------------------------------
# Queries.


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment requests as stored, read with the declared schema."""
    return requests_table(spark, data_dir)


def split_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, repository and its owner and repo pieces."""
    target = key_functions.split_repository(F.col("repository"))
    return requests_table(spark, data_dir).select(
        "request_id",
        "repository",
        target.getField("owner").alias("owner"),
        target.getField("repo").alias("repo"),
    )


def parse_pull_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, ref and the pull request number read from the ref."""
    return requests_table(spark, data_dir).select(
        "request_id",
        "ref",
        key_functions.parse_pull_number(F.col("ref")).alias("pull_number"),
    )


def decode_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id and the subject id carried by each saved response."""
    return decode_lookup_responses_op(responses_table(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with parsed key columns and their first validation failure."""
    return validate_requests_op(requests_table(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose target parses, with the parsed key."""
    return valid_requests_op(requests_table(spark, data_dir))


def quarantine_invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job on the requests that parse; return those set aside before it."""
    store = new_work_dir(spark, "quarantine")
    job = QuarantineJob(requests_table(spark, data_dir), subjects_table(spark, data_dir), store)
    job.run()
    return job.quarantined()


def apply_comment_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, the stored body as the comment text, and missing_body flags."""
    requests = requests_table(spark, data_dir).select("request_id", "body")
    return apply_comment_body_op(requests)


def resolve_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated requests with the subject id of their exact key, or subject_not_found."""
    validated = validate_requests_op(requests_table(spark, data_dir))
    return resolve_subjects_op(validated, subjects_table(spark, data_dir))


def subject_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject keys that repeat or lack an id; empty when the table is usable."""
    return subject_key_conflicts_op(subjects_table(spark, data_dir))


def annotate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job; return the outcome of every request row."""
    return comment_run(spark, data_dir, "annotate_requests").outcomes()


def annotate_requests_fixed_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job with the launcher's constant text; return the outcomes."""
    run = comment_run(spark, data_dir, "annotate_requests_fixed_body", LAUNCHER_BODY)
    return run.outcomes()


def post_request_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job; return the comments it appended."""
    return comment_run(spark, data_dir, "post_request_comments").comments()


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job; return the failures table it wrote."""
    return comment_run(spark, data_dir, "failed_requests").failures()


def comment_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored comments shaped as the host's nested receipts."""
    return comment_receipts_op(posted_comments_table(spark, data_dir))


def request_receipt_or_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its comment receipt or its failure reason."""
    return request_receipt_or_reason_op(outcomes(spark, data_dir))


def outcome_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows per outcome of one run."""
    return outcome_error_counts_op(outcomes(spark, data_dir))


def commented_subject_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pull requests receiving a comment."""
    return commented_subject_count_op(outcomes(spark, data_dir))


def approx_commented_subject_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the distinct pull requests receiving a comment."""
    return approx_commented_subject_count_op(outcomes(spark, data_dir))


def comments_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per commented pull request."""
    return comments_per_subject_op(outcomes(spark, data_dir))


def unresolved_subject_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed targets that match no subject, with their request counts."""
    resolved = resolve_subjects_op(
        validate_requests_op(requests_table(spark, data_dir)), subjects_table(spark, data_dir)
    )
    return unresolved_subject_keys_op(resolved)


def repository_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, comments and failures per stored repository value."""
    return repository_outcome_counts_op(outcomes(spark, data_dir))


def lookup_subject_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved lookup ids compared with the ids resolved from the requests."""
    resolved = outcomes(spark, data_dir)
    return lookup_subject_agreement_op(resolved, responses_table(spark, data_dir))


def annotate_from_saved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes with subject ids taken from saved lookup responses."""
    return annotate_from_saved_lookups_op(
        requests_table(spark, data_dir), responses_table(spark, data_dir)
    )


def repeated_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request_ids stored more than once, with their row counts."""
    return repeated_request_rows_op(requests_table(spark, data_dir))


def conflicting_saved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request_ids whose saved responses disagree, with their answer counts."""
    return conflicting_saved_lookups_op(responses_table(spark, data_dir))


def busiest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 parsed targets drawing the most request rows, with their share."""
    return busiest_targets_op(validate_requests_op(requests_table(spark, data_dir)))


def comment_history_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per pull request over the stored history plus this run's comments."""
    return comment_history_per_subject_op(
        posted_comments_table(spark, data_dir), outcomes(spark, data_dir)
    )


def build_subjects_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a subjects table from the requests and the saved answers; return it."""
    folder = new_work_dir(spark, "built-subjects")
    build_subjects(requests_table(spark, data_dir), responses_table(spark, data_dir), folder)
    return read_built_subjects(spark, folder).select("owner", "repo", "pull_number", "subject_id")


def suggest_missed_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For targets without a subject, those that differ in case or outer white space only."""
    missed = unresolved_subject_keys(spark, data_dir)
    return suggest_missed_subjects_op(missed, subjects_table(spark, data_dir))


def keep_standing_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job over the stored history, one comment per pull request; return those."""
    job = StandingCommentJob(
        requests_table(spark, data_dir),
        subjects_table(spark, data_dir),
        posted_comments_table(spark, data_dir),
        new_work_dir(spark, "standing"),
    )
    job.run()
    return job.standing()


def post_daily_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job with one comment per pull request and day; return the digests."""
    store = new_work_dir(spark, "digests")
    job = DigestJob(requests_table(spark, data_dir), subjects_table(spark, data_dir), store)
    job.run()
    return job.digests().select("subject_id", "day", "body", "n_texts", "n_requests")
