"""DataFrame operators of the star schema: hygiene, dimensions, facts and audits."""
