"""Command-line entry point for the text jobs: ``python -m tabulark.llm``."""

from tabulark.cli import main
from tabulark.llm import jobs

TEXT_JOBS = (
    jobs.page_texts,
    jobs.license_notices,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.packed_documents,
    jobs.nearest_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in TEXT_JOBS})
