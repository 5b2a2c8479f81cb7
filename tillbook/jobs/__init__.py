"""Jobs that write data: warehouse load, backfill and repair, report export, and derived table updates."""
