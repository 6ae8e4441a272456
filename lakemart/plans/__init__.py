"""Jobs and reports: compositions of sources and operators, runnable over a folder of tables."""
