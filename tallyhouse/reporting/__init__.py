"""Revenue reports for finance: marts, the dashboard, trends and investigations."""
