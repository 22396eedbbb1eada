SELECT round_id, report, row_no, c1, c2, c3, c4, c5, if(layout = 'basket', 2, 1) AS built_in_run
FROM {downloaded_reports with small_basket_price as edited_basket_price}
