"""Read landing data and write results atomically, so readers never see a partial write."""
