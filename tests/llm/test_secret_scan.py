"""Tests for secret detection by pattern matching and assignment tracking. All credentials are synthetic."""

import hashlib

import pytest

from edgeframe.llm.queries import SECRET_COUNTS_SQL, secret_spans
from edgeframe.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_sql_rows,
    with_conflicting_columns,
)


def find_literal_secrets(text):
    return [
        text[secret.start : secret.end]
        for secret in scan_text(text)
        if secret.kind == "literal"
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('dbPassword = "tr0ub4dor&3"', ["tr0ub4dor&3"]),
        ('{"client_secret": "opensesame", "name": "x9y8z7w6v5"}', ["opensesame"]),
        ("export SIGNING_KEY=hunter22\nnext", ["hunter22"]),
        ("SIGNING_KEY=aHVudGVyMjI= run", ["aHVudGVyMjI="]),
        ("smtp:\n  pwd: s3cr3t!pw", ["s3cr3t!pw"]),
        ("conf['api-key'] => 'zz91-kk20'", ["zz91-kk20"]),
        ('token: str = "abc123def"', ["abc123def"]),
        ('#define API_KEY "k-991-abc"', ["k-991-abc"]),
        ("<password>hunter22</password>", ["hunter22"]),
        ('dsn = "Server=db1;Pwd=hunter22;Port=5"', ["hunter22"]),
        ("Run: tool --passphrase=hunter22", ["hunter22"]),
        ('a = "Zm9v1"\nb = a + "YmFy2"\nc := b\nauth_token = c', ["Zm9v1", "YmFy2"]),
        ('x = "first-1x"\nx = "second-2y"\npassword = x', ["second-2y"]),
        ("password=${later}\nlater=hunter22", ["hunter22"]),
        ('V=hunter22\nDB_PASS="$V" DB_PASSWORD=$V', ["hunter22"]),
        ('greeting = "tr0ub4dor&3"', []),
        ('password = os.environ["DB_PASSWORD_1"]', []),
        ('password = read_password2()\npassword_file = "/run/secret1"', []),
        (
            'password = "changeme"\ntoken = "xxxxxxxxxx"\nif password == "hunter22": pass',
            [],
        ),
        ("a = b\nb = a\npassword = a", []),
        ("The secret: patience.", []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, expected):
    assert find_literal_secrets(text) == expected


def test_known_patterns_report_code_point_offsets():
    text = "é😀 PassWord' = 0123456789abcdef AKIA0123456789ABCD AKIA0123456789ABC token=short ſecret=aaaabbbbccccX"
    matches = [secret[:3] for secret in scan_text(text) if secret.kind != "literal"]
    assert matches == [("assign", 3, 31), ("hex", 15, 31), ("access", 32, 50)]


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a:",
        '"',
        'a="',
        '"a="',
        "password=a\n",
        "a.",
        "<a",
        "x=x + 'y'\n",
        "=",
        " ",
    ],
)
def test_scans_repetitive_text_in_linear_time(unit):
    assert (
        find_literal_secrets(unit * 50_000 + '\n;token = "abc123def"')[-1]
        == "abc123def"
    )


def test_matches_sql_on_sample_data(spark, larger_sample_dir):
    rows = secret_spans(spark, larger_sample_dir).collect()
    assert_rows(
        [row[:4] for row in rows], fetch_sql_rows(SECRET_COUNTS_SQL, larger_sample_dir)
    )
    assert any(row.n_literal for row in rows)
    for row in rows:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("literal")
        )
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()


def test_handles_edge_case_rows(spark):
    clean_rows = list(
        enumerate(text for text in EDGE_CASE_TEXTS if text != "a" * 5_000)
    )
    secret_templates = [
        (None, "é {} b"),
        (20, "{}"),
        (20, "{}"),
        (21, LONG_TEXT + " {}"),
    ]
    secret = "password=0123456789abcdef"
    rows = clean_rows + [
        (doc_id, template.format(secret)) for doc_id, template in secret_templates
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "secrets")
    secret_counts = [
        (row.doc_id, len(row.secrets)) for row in find_secrets(docs_df).collect()
    ]
    assert_rows(
        secret_counts,
        [(doc_id, 0) for doc_id, _ in clean_rows]
        + [(doc_id, 3) for doc_id, _ in secret_templates],
    )
    redacted_rows = clean_rows + [
        (doc_id, template.format("[SECRET]")) for doc_id, template in secret_templates
    ]
    assert_rows(redact_secrets(docs_df), [(*row, "extra") for row in redacted_rows])
    assert (
        find_secrets(docs_df.limit(0)).collect()
        == redact_secrets(docs_df.limit(0)).collect()
        == []
    )
