"""Jobs over the whole model: dimension and fact builds, daily runs, reports and audits."""
