"""The fused preparation equals its operators applied one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from odlens.operators import legs
from odlens.operators import tickets as tk
from odlens.plans.prepare import prepare_tickets
from odlens.schemas import PREPARED_TICKET_COLUMNS, TICKET_KEY
from odlens.sources.tables import read_coupons, read_tickets


def test_fused_preparation_equals_step_by_step(spark, odd_dir):
    t, c = read_tickets(spark, odd_dir), read_coupons(spark, odd_dir)
    step = tk.filter_fare_bounds(tk.filter_credible(tk.dedupe_tickets(t)))
    step, c1 = tk.drop_incomplete_itineraries(step, c)
    step = tk.resolve_ticket_od(step, c1)
    step, _ = tk.keep_consistent_breaks(step, c1)
    step = legs.state_pair_key(legs.od_pair_key(step))
    share = legs.carrier_match_share(t.distinct(), c1).select(*TICKET_KEY, "Distance", "TkOpDistPropMatch").distinct()
    step = step.join(share, TICKET_KEY + ["Distance"], "left")
    step = step.join(legs.ticket_cabin(c1), TICKET_KEY, "inner").select(*PREPARED_TICKET_COLUMNS)
    fused = prepare_tickets(t, c)
    norm = [F.round(F.col(x), 9).alias(x) if x == "TkOpDistPropMatch" else F.col(x) for x in PREPARED_TICKET_COLUMNS]
    a = sorted(map(tuple, fused.select(*norm).collect()), key=repr)
    b = sorted(map(tuple, step.select(*norm).collect()), key=repr)
    assert a == b
