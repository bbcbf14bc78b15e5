"""Command line: ``python -m plume JOB ARGS...``.

Jobs that read a flight or like file take ``INPUT OUTPUT``; jobs over a folder
of tables take ``TABLES_DIR OUTPUT``. Jobs that set unusable rows aside take a
third folder for them; ``shred-by-columns TABLES_DIR COLUMNS OUTPUT REJECTED`` takes
a list of columns as JSON text, and ``current-posts DOCUMENTS CHANGES OUTPUT`` adds
a version to its output. Other outputs are new folders. On a cluster, submit this file
with ``spark-submit``; its master and settings hold.
"""

from __future__ import annotations

import sys

from plume.session import job_session


def _communities(spark, edges_path, output):
    from plume.operators.graph import clean_edges
    from plume.plans.communities import communities_job
    from plume.sources.readers import read_edges_csv

    edges = spark.read.parquet(edges_path) if edges_path.endswith(".parquet") else read_edges_csv(spark, edges_path)
    result, _ = communities_job(clean_edges(edges), output, f"{output}/_state")
    print(f"rounds={result.rounds} converged={result.converged}")


def _likes_to_communities(spark, likes_path, output):
    from plume.plans.communities import likes_to_community_graph_job
    from plume.sources.readers import read_like_lines

    likes_to_community_graph_job(spark, read_like_lines(spark, likes_path), output, f"{output}/_state")


def _jobs():
    from plume.plans import colike, delays, documents, flights, users

    return {
        "user-like-history": users.user_like_history_job,
        "learn-arrival-delays": delays.learn_arrival_delays_job,
        "csv-to-json-lines": documents.csv_files_to_documents_job,
        "slowest-taxi-airport": flights.slowest_taxi_airport_job,
        "busiest-origin": flights.busiest_origin_job,
        "top-late-origins": flights.top_late_origins_job,
        "typed-flights": lambda s, i, o: flights.typed_flights_job(s, i, o).show(29),
        "colike-edges": colike.colike_edges_job,
        "communities": _communities,
        "likes-to-communities": _likes_to_communities,
        "export-documents": documents.export_documents_job,
        "documents-to-csv": documents.documents_to_csv_job,
        "table-to-xml": documents.table_to_xml_job,
    }


def _jobs_with_rejects():
    from plume.plans import colike, documents

    return {
        "valid-like-records": colike.valid_like_records_job,
        "ingest-documents": documents.ingest_documents_job,
        "shred-documents": documents.shred_documents_job,
        "patch-documents": documents.patch_documents_job,
        "xml-to-table": documents.xml_to_table_job,
        "xml-files-to-table": documents.xml_files_to_table_job,
        "xml-files-to-documents": documents.xml_files_to_documents_job,
        "current-posts": documents.current_posts_job,
    }


def main(argv: list[str]) -> int:
    from plume.plans.documents import shred_by_column_list_job

    jobs, with_rejects = _jobs(), _jobs_with_rejects()
    by_size = {3: jobs, 4: with_rejects, 5: {"shred-by-columns": shred_by_column_list_job}}
    job = by_size.get(len(argv), {}).get(argv[0] if argv else "")
    if job is None:
        print(__doc__)
        print("jobs:", ", ".join(sorted(jobs)))
        print("jobs with a folder for unusable rows:", ", ".join(sorted(with_rejects)))
        return 2
    job(job_session(f"plume {argv[0]}"), *argv[1:])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
