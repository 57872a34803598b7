"""Business rules of the board: which payments count and where they go.

All rules live in one frozen object so a deployment can change them without
touching the jobs.  The defaults are the campus dashboard's rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


@dataclass(frozen=True)
class Segment:
    """A part of the local day counted on the board.

    ``start_hour`` and ``end_hour`` are hours of the UTC+8 wall clock; the
    start is included and the end excluded.
    """

    name: str
    start_hour: int
    end_hour: int

    @property
    def start_ms(self) -> int:
        return self.start_hour * HOUR_MS

    @property
    def end_ms(self) -> int:
        return self.end_hour * HOUR_MS


@dataclass(frozen=True)
class BoardRules:
    """Validation, routing and timing rules.

    Codes are compared on their text form, so a JSON number ``50`` and a JSON
    string ``"50"`` are the same code while ``"050"`` is not.
    """

    # Fee types (FeeNum) that count as a payment.
    fee_types: tuple[str, ...] = ("50", "98", "100")
    # Dealers (DealerNum) whose payments are counted: canteen windows and the two shops.
    dealers: tuple[str, ...] = ("1001", "1002", "1003", "1004", "1007", "1008", "1009", "1015")
    # Dealers that make up the supermarket channel; the other counted dealers are canteen.
    supermarket_dealers: tuple[str, ...] = ("1003", "1009")
    # Canteen meals on the UTC+8 wall clock: breakfast 06-09, lunch 11-13, dinner 16-19.
    meals: tuple[Segment, ...] = field(
        default_factory=lambda: (
            Segment("breakfast", 6, 9),
            Segment("lunch", 11, 13),
            Segment("dinner", 16, 19),
        )
    )
    # The supermarket segment covers the whole local day.
    supermarket: Segment = field(default_factory=lambda: Segment("supermarket", 0, 24))
    # DealTime is the local wall clock written as if it were UTC; local = UTC + 8 h.
    utc_offset_hours: int = 8
    # Bounded out-of-orderness of the live board's watermark.
    watermark_delay_ms: int = 3_000
    # Success flag (RecFlag) and insert operation code.
    success_flag: str = "1"
    insert_op: str = "c"

    @property
    def offset_ms(self) -> int:
        return self.utc_offset_hours * HOUR_MS

    @property
    def segments(self) -> tuple[Segment, ...]:
        """The four board segments in board order."""
        return (*self.meals, self.supermarket)

    @property
    def segment_names(self) -> tuple[str, ...]:
        return tuple(s.name for s in self.segments)

    def segment(self, name: str) -> Segment:
        for s in self.segments:
            if s.name == name:
                return s
        raise KeyError(name)


DEFAULT_RULES = BoardRules()

# Board JSON keys in published order, one per segment.
BOARD_KEYS = (
    ("breakfast", "breakfastNum"),
    ("lunch", "lunchNum"),
    ("dinner", "dinnerNum"),
    ("supermarket", "supermarketNum"),
)
