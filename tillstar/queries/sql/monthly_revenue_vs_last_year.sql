SELECT
    this.month, this.revenue, prior.revenue AS last_year_revenue,
    round((100 * (this.revenue - prior.revenue)
        / nullif(prior.revenue, 0))::DECIMAL(30, 9), 2)::DOUBLE
        AS growth_pct
FROM month_series this
LEFT JOIN month_series prior ON prior.month_start = this.month_start - INTERVAL 1 YEAR
