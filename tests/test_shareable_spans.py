"""Tests that SQL literals are masked in the shareable span table."""

import json

from telemill.operators.privacy.strict import strict_span_publish
from tests.support.outputs import read_output_rows


def test_whitespace_padded_db_system_selects_dialect_quoting_rules(spark, build, out):
    data_json = json.dumps(
        {
            "db.system": "\tMySQL\n",
            "db.statement": 'SELECT * FROM users WHERE name = "ann"',
        }
    )
    strict_span_publish(
        spark,
        build(spans=[{"record_id": 1, "kind": "job", "data_json": data_json}]).folder,
        out,
    )
    assert [
        row["db_statement"] for row in read_output_rows(spark, out, "shareable/spans")
    ] == ["SELECT * FROM users WHERE name = ?"]
