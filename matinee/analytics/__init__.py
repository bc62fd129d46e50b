"""Analytics reports that supplement the seven KPI tables for film selection and scheduling."""
