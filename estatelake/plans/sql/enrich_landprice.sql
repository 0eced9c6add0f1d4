SELECT * FROM lp_enriched
