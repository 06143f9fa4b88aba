SELECT tender_id, line_no, bid_id, bid_on, label FROM labelled WHERE label IS NOT NULL
