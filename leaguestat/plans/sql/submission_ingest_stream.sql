{ingest_result_submissions}
