"""Relay configuration: limits on ingestion, forwarding and delivery."""

from __future__ import annotations

from dataclasses import dataclass

from gaugeway.functions.timestamps import SECOND
from gaugeway.functions.topics import validate_pattern


@dataclass(frozen=True)
class RelaySettings:
    """Subscription, quotas and timeouts of a relay.

    Every capacity is a quota per epoch-aligned window of arrival time, so drops are deterministic:
    they depend only on the data, not on cluster throughput.

    Attributes:
        topic_pattern: The topics that ingestion subscribes to.
        window_seconds: The length of a quota window.
        queue_capacity: Maximum readings per window for an ingestor without a positive queue size.
        hub_capacity: Maximum requests per window that a gateway forwards to its subscribers.
        subscriber_capacity: Maximum frames per window that a subscriber accepts before eviction.
        heartbeat_seconds: The inactivity timeout of a subscriber session; 0 disables it.
    """

    topic_pattern: str = "sensors/#"
    window_seconds: int = 5
    queue_capacity: int = 1000
    hub_capacity: int = 1024
    subscriber_capacity: int = 256
    heartbeat_seconds: int = 60

    def __post_init__(self) -> None:
        validate_pattern(self.topic_pattern)
        for name in (
            "window_seconds",
            "queue_capacity",
            "hub_capacity",
            "subscriber_capacity",
        ):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )
        if self.heartbeat_seconds < 0:
            raise ValueError("heartbeat_seconds must not be negative")

    @property
    def window(self) -> int:
        """The length of a quota window in microseconds."""
        return self.window_seconds * SECOND

    def require_hourly_windows(self) -> None:
        """Raise if windows can cross hour boundaries, since hourly reports could not attribute them."""
        if 3600 % self.window_seconds:
            raise ValueError(
                f"window_seconds must divide an hour, got {self.window_seconds}"
            )


DEFAULT_SETTINGS = RelaySettings()
