"""Jobs over the extracts: history, stages, reports, publication, reference SQL."""
