"""Reports on players, tournaments, measures and odds, built from warehouse tables."""
