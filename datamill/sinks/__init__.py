"""Writers for the reports and tables the jobs produce."""
