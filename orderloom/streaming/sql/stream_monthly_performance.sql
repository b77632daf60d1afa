-- include: reports/monthly_performance
