"""Landing-folder readers on small files."""

from __future__ import annotations

import os
from datetime import datetime

from carrierlake.session import run_folder
from carrierlake.sources.claims import flatten_claims
from carrierlake.sources.landing import list_landing_files, read_claim_files


def test_claim_files_keep_every_line_with_lineage(spark):
    folder = run_folder(spark, "claims-landing")
    os.makedirs(folder)
    # Made-up claim lines: a good one, a blank line, a truncated document.
    lines = ['{"claim_id":"C1","policy_number":"P1","address":{"city":"Reno"}}', "   ", '{"claim_id":"C2"']
    with open(f"{folder}/clm_a.ndjson", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = read_claim_files(spark, folder, datetime(2026, 3, 1, 3))
    rows = raw.collect()
    assert len(rows) == 3 and {r.file_name for r in rows} == {"clm_a.ndjson"}
    flat = flatten_claims(raw).collect()
    assert [(r.claim_id, r.city) for r in flat] == [("C1", "Reno")]
    listed = list_landing_files(spark, folder).collect()
    assert [(r.file_name, r.size_bytes) for r in listed] == [("clm_a.ndjson", os.path.getsize(f"{folder}/clm_a.ndjson"))]
