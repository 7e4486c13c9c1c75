-- The part of the grid that enters the fit.
SELECT pchc, mkt, seg, est_income, qtr, pack_id, sales FROM frame_sales_grid WHERE panel = 1
