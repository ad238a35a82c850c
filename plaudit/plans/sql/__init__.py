"""Reference SQL for the jobs, as plain statements over the stored tables.

Each ``<job>.sql`` file states what the job of the same name returns, written
independently of the Spark plan (often in a longer, join-heavy shape), so the
two can be compared.  The statements use portable SQL plus a few common list
and regular-expression functions.  The placeholder ``__TSV_REVIEWS__`` stands
for the shared fragment that parses raw review TSV lines into a
``tsv_reviews`` relation.  A statement file whose first line reads
``-- same result as: <job>`` stands for that job's statement (a streaming job
whose final table equals a batch job's result).
"""

from __future__ import annotations

from importlib import resources

TSV_PLACEHOLDER = "__TSV_REVIEWS__"
SAME_AS = "-- same result as:"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The statement for job ``name``, with shared fragments filled in."""
    text = _read(name)
    if text.startswith(SAME_AS):
        return load(text.splitlines()[0][len(SAME_AS):].strip())
    if TSV_PLACEHOLDER in text:
        text = text.replace(TSV_PLACEHOLDER, _read("tsv_reviews_fragment").strip())
    return text


def available() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.endswith("_fragment.sql")
    )
