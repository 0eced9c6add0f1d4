SELECT * FROM lp_ranked
