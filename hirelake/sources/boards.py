"""Job board requests, run as one Spark task per search term and location."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirelake.schemas import SEARCH_RESPONSES
from hirelake.sources.scratch import materialise

# (term, location, max results) -> (HTTP status, body)
Fetch = Callable[[str, str, int], tuple[int, str]]

# The default search grid and page size.
SEARCH_TERMS = ("Data Engineer", "Junior Data Engineer", "ETL Developer")
LOCATIONS = ("India", "Remote")
MAX_RESULTS = 100


def fetch_search_grid(
    spark: SparkSession,
    fetch: Fetch,
    run_at: datetime,
    terms: Sequence[str] = SEARCH_TERMS,
    locations: Sequence[str] = LOCATIONS,
    max_results: int = MAX_RESULTS,
) -> DataFrame:
    """Fetch a search response for every combination of term and location.

    A request that raises is recorded with a null status and the error as its body; other requests continue.
    Responses are materialised before they are returned, so later actions never repeat the requests.
    """
    searches = [
        (term.strip(), location.strip()) for term, location in product(terms, locations)
    ]
    columns = ["response_id", "search_term", "search_location", "http_status", "body"]

    def fetch_response(response_id: int) -> tuple:
        try:
            status, body = fetch(*searches[response_id], max_results)
        except Exception as error:
            status, body = None, repr(error)
        return (response_id, *searches[response_id], status, body)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(fetch_response, batch["id"]), columns=columns, dtype=object
            )

    requests_df = spark.range(len(searches), numPartitions=max(len(searches), 1))
    responses_df = requests_df.mapInPandas(
        fetch_partition,
        ", ".join(f"{name} {SEARCH_RESPONSES[name]}" for name in columns),
    )
    return materialise(
        responses_df.withColumn("run_at", lit(run_at)).select(*SEARCH_RESPONSES)
    )


def make_url_fetcher(url_template: str, timeout_seconds: float = 130) -> Fetch:
    """Build a fetcher from a URL template with ``{term}``, ``{location}`` and ``{limit}`` placeholders."""

    def fetch(term: str, location: str, limit: int) -> tuple[int, str]:
        url = url_template.format(
            term=urllib.parse.quote(term, safe=""),
            location=urllib.parse.quote(location, safe=""),
            limit=limit,
        )
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.status or 200, response.read().decode()
        except urllib.error.HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")

    return fetch
