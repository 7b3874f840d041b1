"""Extraction from HTML pages: tieba pages and embedded page state. The
pages below are made up for the tests (hosts end in .example)."""

from __future__ import annotations

import datetime as dt

from feedlake.operators import wb, xhs

SEARCH = """<div class="s_post"><span class="p_title"><a data-tid="81" href="/p/81?pid=1">标题 一</a></span>
<div class="p_content"> 摘要 </div><a class="p_forum" href="/f?kw=%B5%A5"><font>单机</font></a>
<a href="/home/main?id=tb.1&un=%B3">作者</a><font class="p_date">2024-04-17 17:09</font></div>
<div class="s_post"><span class="p_title"><a href="/p/82">没有编号</a></span></div>"""

FORUM = """<a class="card_title_fname" href="/f?kw=x">健身吧</a>
<!-- <ul id="thread_list"><li data-field="{&quot;id&quot;: 9, &quot;author_nickame&quot;: &quot;风&quot;,
&quot;reply_num&quot;: 2}"><a class="j_th_tit">题</a><div class="threadlist_abs"> 摘 </div>
<a class="frs-author-name" href="/home/main?id=a">风</a></li><li data-field="">空</li></ul> -->"""

THREAD = """<html><head><title>帖子_骑行吧_贴吧</title><meta name="description" content="描述"></head><body>
<a id="lzonly_cntn" href="/p/8003?see_lz=1">只看楼主</a><a class="card_title_fname">骑行吧</a>
<div class="p_postlist"><div class="l_post" data-field="{&quot;content&quot;: {&quot;post_id&quot;: 15,
&quot;comment_num&quot;: 1, &quot;forum_id&quot;: 67}}"><a class="p_author_face" href="/home/main?id=u">
<img src="https://cdn.example/a.jpg"></a><a class="p_author_name" href="/home/main?id=u">风呀</a>
<div class="d_post_content"> 一 &amp; <b>二</b> </div><div class="post-tail-wrap"><span>IP属地:广东</span>
<span class="tail-info">1楼</span><span class="tail-info">2024-03-29 19:00</span></div></div></div>
<ul id="thread_theme_5"><li class="l_reply_num"><span class="red">12</span>回复，共<span class="red">2</span>页</li></ul>
</body></html>"""

REPLIES = """<ul><li class="lzl_single_post" data-field="{&quot;spid&quot;: 151, &quot;showname&quot;: &quot;橙子&quot;}">
<a class="lzl_p_p"><img src="https://cdn.example/b.jpg"></a><span class="lzl_content_main"> 十六 </span>
<span class="lzl_time">2024-4-9 1:05</span>
<li class="lzl_single_post" data-field="{&quot;spid&quot;: 152}"><span class="lzl_content_main">后一条</span>
<span class="lzl_time">2024-04-10 12:00</span></li></ul>"""

PROFILE = """<div class="userinfo_left_head"><img src="https://cdn.example/c.jpg"></div>
<span class="userinfo_username "> 糖 </span><p class="space"><a href="/home/main?un=%CC%C7&id=tb.1.2&fr=home">糖</a></p>
<span class="concern_num">(<a>374</a>)</span><span class="concern_num">(<a>77</a>)</span>
<div class="userinfo_userdata"><span class="userinfo_sex userinfo_sex_female"></span><span>吧龄:12.3年</span>
<span>IP属地:未知</span></div><ul class="new_list"><li><div class="thread_name"><a href="/p/8007?fr=home">帖</a></div></li></ul>"""


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, p, k, u, 200, dt.datetime(2024, 1, 1), h) for i, (p, k, u, h) in enumerate(rows)],
        "page_id bigint, platform string, kind string, url string, status int, captured_at timestamp, html string")


def test_xhs_note_state(spark):
    html = ('<script>window.__INITIAL_STATE__={"note":{"noteDetailMap":{"n1":{"note":{"noteId":"n1","title":'
            '"t","ipLocation":undefined,"interactInfo":{"likedCount":"5"},"user":{"userId":"u"}}}}}}</script>')
    pages = _pages(spark, [("xhs", "note_page", "https://www.xhs.example/explore/n1?x=1", html),
                           ("xhs", "note_page", "https://www.xhs.example/explore/n2", "<html>blocked</html>")])
    notes, rejects = xhs.page_notes(pages)
    r = notes.first()
    assert (r.note_id, r.title, r.ip_location, r.liked_count, r.user_id) == ("n1", "t", "", "5", "u")
    assert [x.page_id for x in rejects.collect()] == [1]


def test_wb_render_data(spark):
    html = ('<script>var $render_data = [{"status": {"id": "49", "text": "全文<a href=\\"x\\">链接</a>",'
            '"isLongText": true, "created_at": "Tue Mar 05 09:30:00 +0800 2024", "user": {"id": 5}}}]\n[0] || {};'
            '</script>')
    pages = _pages(spark, [("wb", "detail_page", "https://m.wb.example/detail/49", html)])
    r = wb.page_state(pages).first()
    assert (r.note_id, r.content, r.is_long_text, r.user_id) == ("49", "全文链接", True, "5")
