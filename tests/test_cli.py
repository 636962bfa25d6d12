from ledgerline.__main__ import discover_jobs, main


def test_jobs_are_discovered_by_signature():
    jobs = discover_jobs()
    for name in ("statements.build_statement_facts", "explore.top_companies", "filing_checks.repeated_accession_numbers",
                 "auto_ingest.auto_ingest", "archive_loads.raw_tables"):
        assert name in jobs
    assert "statements.statement_facts" not in jobs  # a transform over DataFrames, not a job


def test_list_and_unknown_job(capsys):
    assert main(["list"]) == 0
    assert "explore.top_companies" in capsys.readouterr().out
    assert main(["run", "no.such_job", "/nowhere"]) == 2


def test_run_prints_rows(spark, small_dir, capsys):
    assert main(["run", "explore.company_count", small_dir, "--show", "1"]) == 0
    assert "companies" in capsys.readouterr().out
