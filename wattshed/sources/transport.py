"""HTTP transport that posts each planned request to the market operator as JSON."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError

from wattshed.sources.fetch import FetchResponse


@dataclass(frozen=True)
class HttpTransport:
    """Posts a request's time window to its feed's URL, which may contain an ``{area_id}`` placeholder.

    ``headers`` come from an authenticated session; ``parameters`` holds static values per feed, such as its region.
    """

    urls: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    parameters: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    timeout_seconds: float = 60

    def __call__(self, request: Mapping[str, Any], attempt: int) -> FetchResponse:
        feed = request["feed"]
        start = request["window_start"]
        end = request["window_end"]
        window_params = (
            {"date": start}
            if feed == "curve_page"
            else {"startDate": start, "endDate": end}
        )
        http_request = urllib.request.Request(
            self.urls[feed].format_map(request),
            data=json.dumps(
                {**window_params, **self.parameters.get(feed, {})}
            ).encode(),
            headers={"Content-Type": "application/json", **self.headers},
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return FetchResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            return FetchResponse(error.code)
        except (HTTPException, OSError):
            return FetchResponse(None)
