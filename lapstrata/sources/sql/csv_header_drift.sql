FROM csv_findings
