"""Column expressions shared by all jobs."""

from farewatch.functions.keys import (
    floor_time,
    flight_struct,
    route_key,
    tick_end,
    tick_start,
    window_start,
)
from farewatch.functions.sets import members, sorted_members
