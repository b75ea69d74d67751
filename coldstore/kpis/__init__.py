"""Monthly energy KPIs and their downstream rankings and dashboard feeds."""
