-- Once all requests have arrived, the stream has stored what the batch job returns.
-- uses: explain_requests
SELECT * FROM explain_requests
